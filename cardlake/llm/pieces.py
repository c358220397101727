"""Cut texts into the pieces that BPE encodes one by one.

A deterministic machine reads character classes and marks where pieces
(words with their leading space, numbers, punctuation) begin. It has a dozen
states, so what a stretch of text does to *every* state is one of a few maps.
Texts are cut into equal chunks, all chunks' maps are built side by side, a
parallel prefix scan composes them into each chunk's true start state, and a
second pass marks the pieces.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import regex

from cardlake.llm.vocabulary import WHITE_SPACE

# Character classes. Some letters matter for contractions ('s 't 'm 'd 're 've
# 'll); END separates texts.
SPACE, WHITE, LETTER, NUMBER, OTHER, APOSTROPHE, STMD, RV, L, E, END = range(11)
LETTERS = {LETTER, STMD, RV, L, E}
# Machine states, named for what was read last. AWAIT_* hold a letter after an
# apostrophe whose contraction needs one more; *_RUN hold a second or later
# white space, which begins a piece only if a word follows.
(START, WORD, DIGITS, MARKS, QUOTE, AWAIT_E, AWAIT_L,
 ONE_SPACE, ONE_WHITE, SPACE_RUN, WHITE_RUN) = range(11)
CHUNK = 256


def begin(c: int) -> tuple[int, int, int]:
    """A piece begins at a character of class c."""
    state = {SPACE: ONE_SPACE, WHITE: ONE_WHITE, NUMBER: DIGITS, OTHER: MARKS,
             APOSTROPHE: QUOTE, END: START}.get(c, WORD)
    return state, 1, 0


def step(state: int, c: int) -> tuple[int, int, int]:
    """Next state; whether a piece begins here; whether one began at the
    character before, which was undecided until now."""
    held = int(state in (AWAIT_E, AWAIT_L) or state in (SPACE_RUN, WHITE_RUN) and c not in (SPACE, WHITE, END))
    if (state, c) in ((AWAIT_E, E), (AWAIT_L, L), (QUOTE, STMD)):
        return START, 0, 0
    if state == QUOTE and c in (RV, L):
        return (AWAIT_E if c == RV else AWAIT_L), 0, 0
    if state in (ONE_SPACE, ONE_WHITE, SPACE_RUN, WHITE_RUN) and c in (SPACE, WHITE):
        return (SPACE_RUN if c == SPACE else WHITE_RUN), 0, 0
    if state in (ONE_SPACE, SPACE_RUN) and c != END:  # a space belongs to what follows it
        return (MARKS if c == APOSTROPHE else begin(c)[0]), 0, held
    if (state in (WORD, AWAIT_E, AWAIT_L) and c in LETTERS or state == DIGITS and c == NUMBER):
        return (DIGITS if c == NUMBER else WORD), 0, held
    if state in (MARKS, QUOTE) and c in (OTHER, APOSTROPHE):
        return MARKS, 0, 0
    return begin(c)[0], 1, held


@functools.lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point."""
    table = np.full(0x110001, OTHER, dtype=np.uint8)
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (f"[{WHITE_SPACE}]", WHITE),
                          (" ", SPACE), ("'", APOSTROPHE), ("[stmd]", STMD), ("[rv]", RV), ("l", L), ("e", E)):
        found = "".join(regex.findall(pattern, every))
        table[np.frombuffer(found.encode("utf-32-le"), dtype=np.uint32)] = kind
    table[0x110000] = END
    return table


class Splitter:
    """Marks where pieces begin, for many texts at once."""

    def __init__(self) -> None:
        grid = np.array([[step(s, c) for c in range(11)] for s in range(11)], dtype=np.uint8)
        self.next, self.here, self.held = (np.ascontiguousarray(grid[..., k]).ravel() for k in range(3))
        # Every map from states to states that some text brings about.
        steps = [tuple(int(x) for x in grid[:, c, 0]) for c in range(11)]
        maps, self.follow = {tuple(range(11)): 0}, []
        for m in (todo := list(maps)):
            for s in steps:
                then = tuple(s[x] for x in m)
                if then not in maps:
                    maps[then] = len(maps)
                    todo.append(then)
                self.follow.append(maps[then])
        self.follow = np.array(self.follow, dtype=np.uint16)
        self.maps = np.array(todo, dtype=np.uint8)
        lookup = {m: i for m, i in maps.items()}
        self.compose = np.array([[lookup[tuple(int(b[x]) for x in a)] for b in self.maps] for a in self.maps],
                                dtype=np.uint16)

    def starts(self, classes: np.ndarray) -> np.ndarray:
        """Positions at which pieces begin; every END counts as one."""
        width = -(-len(classes) // CHUNK)
        grid = np.full(width * CHUNK, END, dtype=np.uint8)
        grid[: len(classes)] = classes
        grid = np.ascontiguousarray(grid.reshape(width, CHUNK).T)
        whole = np.zeros(width, dtype=np.uint16)
        for column in grid:
            whole = self.follow[whole * np.uint16(11) + column]
        shift = 1
        while shift < width:  # after each round a map covers twice as many chunks
            whole[shift:] = self.compose[whole[:-shift], whole[shift:]]
            shift *= 2
        state = np.r_[np.uint8(START), self.maps[whole[:-1], START]]
        here, held = np.empty((2, CHUNK, width), dtype=np.uint8)
        for k, column in enumerate(grid):
            at = state * np.uint8(11) + column
            here[k], held[k], state = self.here[at], self.held[at], self.next[at]
        here, held = here.T.ravel(), held.T.ravel()
        here[:-1] |= held[1:]
        return np.flatnonzero(here[: len(classes)])


@functools.lru_cache(maxsize=1)
def splitter() -> Splitter:
    """The machine, built once per Python worker."""
    return Splitter()


def lay_out(texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct pieces of all texts; the number of the piece at every
    place, text after text; and the place after each text's last piece.

    That place holds a separator, numbered one beyond the distinct pieces."""
    whole = "\0".join(texts) + "\0"
    codes = np.frombuffer(whole.encode("utf-32-le"), dtype=np.uint32)
    ends = np.cumsum(np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 1) - 1
    classes = character_classes()[codes]
    classes[ends] = END
    starts = splitter().starts(classes)
    widths = np.ones(len(codes), dtype=np.uint8)  # bytes of each character in UTF-8
    for least in (0x80, 0x800, 0x10000):
        widths += codes >= least
    offsets = np.cumsum(widths, dtype=np.int64)
    offsets = np.r_[offsets[starts] - widths[starts], offsets[-1]]
    pieces = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(whole.encode()))
    pieces = pieces.dictionary_encode()
    numbers = pieces.indices.to_numpy().copy()
    places = np.searchsorted(starts, ends)
    numbers[places] = len(pieces.dictionary)
    return pieces.dictionary.to_numpy(zero_copy_only=False).tolist(), numbers, places
