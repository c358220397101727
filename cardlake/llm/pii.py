"""Personal data: candidates by format, boosted trees for the doubtful ones.

Strict formats (e-mail and IP addresses, card numbers with a valid check
digit, international phone numbers) are personal data at once. Generous
generators propose further spans, which may overlap those. Gradient-boosted
trees judge them by format and context. They learn from labelled examples of
loosely written numbers and addresses, and of what only looks like them, set
between words of the corpus. The score from which a span counts is calibrated
on examples the trees have not seen.

All of it runs as Spark expressions: the trees become ``CASE WHEN`` branches
inside the query, so each text is read once and no row changes place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.llm.pii_examples import examples

# Strict formats. A search may start only where a run of the first class
# begins or the last match ended, so long runs are read once; possessive
# repetition keeps long matches off the stack.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]+){3}"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
IP_PART = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Generators: anything around an @ or spelled so, and any longer group of digits.
ADDRESS = (r"(?<![^\s<(\"'])[^\s@<(\"']{1,64}(?:@|\x20?[(\[]at[)\]]\x20?)[^\s@]{3,255}"
           r"(?:\x20[(\[]dot[)\]]\x20?[^\s@]{2,63}){0,4}")
NUMBER = r"(?<![A-Za-z0-9])[+(]?[0-9](?:[\x20().\x2F-]{0,2}[0-9]){6,39}(?![A-Za-z0-9])"

SAMPLE = 500  # texts whose words surround the examples
CERTAIN = 0.98  # share of spans above the threshold that must be right
CONTEXT = 24  # characters before a candidate that the trees look at
PERSONAL = r"\b(?:phone|t[eé]l|call|fax|mobil|m[oó]vil|cell|handy|sms|contact|reach|ssn|social|card|visa|amex|iban|account)"
IMPERSONAL = r"\b(?:order|invoice|isbn|part|serial|version|build|ticket|ref|total|track|id|no|item|pedido|commande|bestell)\b"
DATE = r"\A(?:(?:19|20)[0-9]{2}[.\x2F-][01]?[0-9]\b|[0-3]?[0-9][.\x2F-][0-3]?[0-9][.\x2F-](?:19|20)[0-9]{2}\b)"
DOMAIN = r"(?:@|at[)\]]\x20?)[\p{L}\p{N}-]+(?:\x20?[(\[]?(?:\.|dot)[)\]]?\x20?[\p{L}\p{N}-]+)*\x20?[(\[]?(?:\.|dot)[)\]]?\x20?\p{L}{2,}\W*\z"


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def matches(text: Column, pattern: str, needs: str) -> Column:
    """All matches with ``start``, ``stop``, ``found`` and ``before``, the
    characters in front. Positions are code points. Only texts that fit
    ``needs`` are searched."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    pairs = F.zip_with(found, gaps, lambda m, g: F.struct(m.alias("found"), g.alias("gap")))
    none = F.array().cast("array<struct<start:int,stop:int,found:string,before:string>>")

    def add(done: Column, pair: Column) -> Column:
        start = F.coalesce(F.element_at(done, -1)["stop"], F.lit(0)) + F.length(pair["gap"])
        return F.array_append(done, F.struct(
            start.alias("start"), (start + F.length(pair["found"])).alias("stop"), pair["found"].alias("found"),
            F.lower(F.right(pair["gap"], F.lit(CONTEXT))).alias("before")))

    # One entry more than matches: the gap after the last.
    pairs = F.slice(pairs, F.lit(1), F.size(found))
    return F.when(text.rlike(needs), F.aggregate(pairs, none, lambda a, p: F.when(
        F.size(a) == 0, F.array(F.struct(
            F.length(p["gap"]).alias("start"), (F.length(p["gap"]) + F.length(p["found"])).alias("stop"),
            p["found"].alias("found"), F.lower(F.right(p["gap"], F.lit(CONTEXT))).alias("before")))).otherwise(add(a, p))
    )).otherwise(none)


def strict_spans(text: Column) -> dict[str, Column]:
    """The matches of each strict format that pass its check."""
    some_digits = r"[0-9][0-9().\x20-]{5}"
    return {
        "email": matches(text, EMAIL, "@"),
        "ip": F.filter(matches(text, IP, r"[0-9]\.[0-9]"), lambda m: m["found"].rlike(rf"\A{IP_PART}(?:\.{IP_PART}){{3}}\z")),
        "card": F.filter(matches(text, CARD, some_digits), lambda m: F.length(digits(m["found"])).between(16, 19)
                         & F.call_function("luhn_check", digits(m["found"]))),
        "phone": F.filter(matches(text, PHONE, r"\+[0-9]"), lambda m: F.length(digits(m["found"])).between(8, 15)),
    }


def features(m: Column) -> list[Column]:
    """Format and context of a candidate, as numbers."""
    found, before = m["found"], m["before"]
    count = lambda pattern: F.length(F.regexp_replace(found, pattern, ""))
    return [F.length(found), count("[^0-9]"), count("[^.]"), count("[^ ]"), count("[^-]"), count("[^()]"),
            count("[^A-Za-z]"), F.length(F.regexp_extract(found, r"\A[^0-9]*([0-9]*)", 1)),
            F.length(F.regexp_extract(found, r"([0-9]*)[^0-9]*\z", 1)), found.startswith("+").cast("int"),
            found.contains("@").cast("int"), F.instr(F.reverse(found), "."), before.rlike(r"[=#/_-]\s*\z").cast("int"),
            F.length(F.regexp_extract(found, r"\A[^0-9]*[0-9]+[^0-9]+([0-9]+)", 1)), F.length(F.regexp_replace(found, "[0-9]+", "")),
            found.rlike(r"\A\(?0").cast("int"), found.rlike(DATE).cast("int"),
            found.rlike(DOMAIN).cast("int"), before.rlike(PERSONAL).cast("int"), before.rlike(IMPERSONAL).cast("int")]


@dataclass
class Trees:
    """Boosted trees as nested tuples (feature, threshold, left, right) with
    numbers for leaves, their weights, and the calibrated threshold."""

    trees: list
    weights: list[float]
    threshold: float

    def accepted(self, spans: Column) -> Column:
        """The candidates whose score reaches the threshold."""
        def walk(node, values: Column) -> Column:
            if not isinstance(node, tuple):
                return F.lit(node)
            feature, threshold, left, right = node
            return F.when(values[feature] <= threshold, walk(left, values)).otherwise(walk(right, values))

        def score(values: Column) -> Column:
            return sum((walk(t, values) * w for t, w in zip(self.trees, self.weights, strict=True)), F.lit(0.0))

        # Each feature is worked out once, however many branches ask for it.
        known = F.transform(spans, lambda m: F.struct(
            m["start"].alias("start"), m["stop"].alias("stop"), F.array(*features(m)).alias("values")))
        return F.filter(known, lambda m: score(m["values"]) >= self.threshold)


def candidates(text: Column) -> Column:
    """The generators' spans."""
    return F.concat(matches(text, ADDRESS, r"@|[(\[]at[)\]]"), matches(text, NUMBER, r"[0-9][0-9().\x20\x2F-]{5}"))


def overlaps(m: Column, spans: Column) -> Column:
    return F.exists(spans, lambda s: (s["start"] < m["stop"]) & (m["start"] < s["stop"]))


def train(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> Trees | None:
    """Fit the trees to labelled examples between words of about ``SAMPLE``
    texts, picked by a hash of their id. None if there are no documents."""
    total = docs.count()
    if not total:
        return None
    place = F.pmod(F.xxhash64(id_col), F.lit(1_000_003)) / 1_000_003
    near = docs.where(place < min(1.0, SAMPLE / total)).select(F.left(F.coalesce(text_col, F.lit("")), F.lit(1000)))
    # Words with digits or an @ could be candidates themselves, without a label.
    words = sorted({w for r in near.limit(2 * SAMPLE).collect() for w in r[0].split() if w.isalpha() and len(w) < 30})
    made = docs.sparkSession.createDataFrame(examples(words), "row int, text string, label double")
    each = made.select("row", "label", F.explode(candidates(F.col("text"))).alias("m"))
    table = each.select("row", "label", array_to_vector(F.array(*[f.cast("double") for f in features(F.col("m"))])).alias("features"))
    table = table.coalesce(2).persist()
    try:
        seen = F.pmod("row", F.lit(4)) > 0
        model = GBTClassifier(maxIter=16, maxDepth=4, seed=1, checkpointInterval=-1).fit(table.where(seen))
        scored = model.transform(table.where(~seen)).select(
            F.round(vector_to_array("rawPrediction")[1], 3).alias("score"), "label")
        levels = scored.groupBy("score").agg(F.sum("label").alias("right"), F.count("*").alias("all")).collect()
    finally:
        table.unpersist()
    right = every = 0
    threshold = float("inf")
    # Below 0 a span is more likely wrong than right.
    for level in sorted((r for r in levels if r.score >= 0), reverse=True):
        right, every = right + level.right, every + level["all"]
        if right >= CERTAIN * every:
            threshold = level.score
    return Trees([read_tree(t._java_obj.rootNode()) for t in model.trees], list(model.treeWeights), threshold)


def read_tree(node) -> tuple | float:
    """A tree of Spark's model as nested tuples."""
    if node.getClass().getSimpleName() == "LeafNode":
        return float(node.prediction())
    split = node.split()
    return split.featureIndex(), float(split.threshold()), read_tree(node.leftChild()), read_tree(node.rightChild())


KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,stop:int>>"


def named(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["stop"].alias("stop")))


def with_spans(docs: DataFrame, trees: Trees | None, *, text_col: str = "text", name: str = "spans") -> DataFrame:
    """All columns and the personal data of each text, as an array of kind,
    start and stop in code points, which replaces a column of that name.

    Strict spans come first, by kind and start; then ``doubtful`` ones, which
    only the trees accepted and which overlap no strict one. A null or empty
    text has none; repeated rows stay."""
    own = [f"__{kind}" for kind in KINDS]
    text = F.coalesce(text_col, F.lit(""))
    found = docs.withColumns(dict(zip(own, strict_spans(text).values(), strict=True)))
    strict = F.concat(*[named(F.col(c), kind) for c, kind in zip(own, KINDS, strict=True)])
    if trees is None:
        return found.withColumn(name, strict).drop(*own)
    found = found.withColumn("__strict", strict).withColumn("__more", candidates(text))
    doubtful = trees.accepted(F.filter("__more", lambda m: ~overlaps(m, F.col("__strict"))))
    # The generators may propose a place twice.
    doubtful = F.array_sort(F.array_distinct(named(doubtful, "doubtful")))
    return found.withColumn(name, F.concat("__strict", doubtful)).drop(*own, "__strict", "__more")


def redacted(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in brackets. Of spans that
    overlap, the first one names the whole stretch."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["stop"].alias("stop"), s["kind"].alias("kind"))))

    def replace(done: Column, s: Column) -> Column:
        plain = F.substring(text, done["at"] + 1, s["start"] - done["at"])
        return F.when(s["start"] < done["at"], F.struct(
            done["out"].alias("out"), F.greatest(done["at"], s["stop"]).alias("at"))).otherwise(F.struct(
                F.concat(done["out"], plain, F.lit("["), F.upper(s["kind"]), F.lit("]")).alias("out"), s["stop"].alias("at")))

    return F.when(F.size(spans) > 0, F.aggregate(
        ordered, F.struct(F.lit("").alias("out"), F.lit(0).alias("at")), replace,
        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))).otherwise(text)
