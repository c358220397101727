"""Labelled examples of loosely written personal data and of its lookalikes.

In a layout, ``#`` stands for any digit, ``~`` for a digit from 1 to 9 and
``*`` for an invented word. All numbers and addresses are drawn at random.
"""

from __future__ import annotations

import random

PHONE_LEADS = ("phone", "Phone:", "tel.", "Tel:", "call", "call me at", "fax", "mobile", "cell:", "sms", "contact",
               "reach me on", "Telefon", "teléfono", "móvil", "téléphone", "Handy")
OTHER_LEADS = ("order", "invoice", "ISBN", "part no", "serial", "version", "build", "ticket", "ref", "total", "tracking id",
               "item", "id", "no.", "order #", "id=", "pedido", "commande")
# Each group: what may stand before an item (nothing, too, where it is ""), and the layouts.
RIGHT = (
    (("", *PHONE_LEADS), ("~##-###-####", "(~##) ###-####", "(~##)###-####", "~##.###.####", "~## ### ####", "0~## ######",
                          "0~# #### ####", "0~# #######", "0~##-######", "0~##/######", "0~ ## ## ## ##", "0~.##.##.##.##", "(0~#) ######")),
    (PHONE_LEADS, ("~#########", "0~########", "~##-####", "~## ####", "~## ### ###", "~## ## ## ##", "~#######")),
    (("", "SSN", "SSN:", "social security"), ("~##-##-####",)),
    (("", "card", "amex:"), ("3### ###### #####", "3###-######-#####")),
    (("", "mail", "write to", "contact"), (
        "* [at] *.org", "*.* [at] *.com", "*(at)*.de", "*# (at) *.*.net", "*[at]*.es", "* [at] * [dot] org", "*(at)*(dot)com",
        "*.* (at) * (dot) fr", "*@*ü*.de", "*@é*.fr", "*.*@*ñ*.es", "*@*[.]org")),
)
WRONG = (
    (("", *OTHER_LEADS), ("~######", "~#######", "~#########", "~###########", "################", "#### #### #### ####",
                          "978-~-##-######-#", "978~#########", "~.#.#####.####", "~#-#######", "~###-####-##", "~####-#####")),
    (OTHER_LEADS, ("~##-####", "~## ####")),
    (("", "on", "since", "until", "from"), ("20##-0~-1#", "20##-0~-2# 1#", "19##/1~/0~", "1#.0~.20##", "0~/1#/19##", "2#-0~-20##",
                                            "19##-20##", "19##-19##", "20## 20##", "20##0~1#")),
    (("", "total", "about", "costs"), ("~ ### ###", "~.###.###", "~## ### ###.##", "~#.###.###", "0.#######", "~.#########", "~# ### ###",
                                       "~##.### ~##.###", "~#.#### ~#.####", "~# ~# ~# ~#", "~ ~ ~ ~ ~ ~ ~ ~", "~# ~# ~# ~# ~# ~#")),
    (("", "see", "use"), ("*@*", "*@localhost", "*@^#.#.#", "~@$#.50", "~#@home", "*@{*}", "*@###", "*@*:*", "* (at) *", "* [at] *,",
                          "*(at)once", "*@*/*")),
)
EACH = 60  # examples of a layout


def fill(layout: str, draw: random.Random) -> str:
    """A layout with its places filled at random."""
    word = lambda: "".join(draw.choice("abcdefghiklmnoprstuvwz") for _ in range(draw.randint(3, 9)))
    return "".join(draw.choice("0123456789") if c == "#" else draw.choice("123456789") if c == "~"
                   else word() if c == "*" else c for c in layout)


def examples(words: list[str], seed: int = 1) -> list[tuple[int, str, float]]:
    """Number, text and label (1 for personal data) of each example. ``words``
    stand around the items."""
    draw = random.Random(seed)
    around = lambda: " ".join(draw.choice(words) for _ in range(3)) if words else ""
    out = []
    for label, groups in ((1.0, RIGHT), (0.0, WRONG)):
        for leads, layouts in groups:
            for layout in layouts:
                for k in range(EACH):
                    # Half of the items stand alone where they may.
                    lead = "" if "" in leads and k % 2 else draw.choice(leads)
                    text = f"{around()} {lead} {fill(layout, draw)}{draw.choice(('', '', '.', ','))} {around()}"
                    out.append((len(out), text, label))
    return out
