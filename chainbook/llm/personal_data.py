"""Personal data in texts: exact formats, and boosted trees over looser candidates.

Generators with high recall propose spans, which may overlap.  Spans of an exact
format (e-mail and IP addresses, card and phone numbers) always count.  Boosted
trees score the remaining numbers and long tokens by their own format and by what
stands before them, and those above a threshold calibrated on held-out candidates
are added.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chainbook.llm.tables import settled, text_key

# Exact formats first, then the generators.  Possessive repeats keep long texts linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "number": r"\+?\(?[0-9]++(?:[ ().-]{1,3}+[0-9]++)*+",
    "secret": r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/=-]{16,}+",
}
EXACT = ("email", "ip", "card", "phone")
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_CREDENTIAL = r"(?i)(?:token|secret|passw(?:or)?d|key)\W{1,6}$"

# The threshold is the lowest at which this share of the held-out candidates above it is personal data.
PRECISION = 0.99
CONTEXT = 16


def features() -> dict[str, Column]:
    """What the trees know of a candidate: its own format and what stands before it."""
    return {
        "chars": F.length("value"),
        "digits": F.length(F.regexp_replace("value", "[^0-9]", "")),
        "letters": F.length(F.regexp_replace("value", "[^A-Za-z]", "")),
        "dots": F.length(F.regexp_replace("value", "[^.]", "")),
        "groups": F.size(F.split("value", "[^A-Za-z0-9]+")),
        "plus": F.col("value").startswith("+").cast("int"),
        "hex": F.col("value").rlike("^[0-9a-fA-F]+$").cast("int"),
        "assigned": F.col("before").rlike("[=:]\\W*$").cast("int"),
        "quoted": F.col("before").rlike("[\"']$").cast("int"),
        "after_word": F.col("before").rlike("[a-z] $").cast("int"),
    }


def _luhn(digits: Column) -> Column:
    """Whether the last digit is the right check digit."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(2 * d.cast("int") - F.when(d >= "5", 9).otherwise(0)),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def is_exact(kind: Column, value: Column) -> Column:
    """Whether a match of an exact format's pattern also meets the conditions on its digits."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    size = F.length(digits)
    card = F.when(size.between(12, 19), _luhn(digits)).otherwise(False)
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"))
        .when(kind == "card", card)
        .when(kind == "phone", size.between(9, 15))
        .otherwise(False)
    )


def candidates(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_key, kind, start, end, value, before)`` for every match of every pattern.

    ``start`` and ``end`` count characters, and ``before`` is the text just ahead.
    """
    text = F.col("text")

    def matches(kind: str, pattern: str) -> Column:
        # The pieces between matches and the matches take turns, so their lengths give the positions.
        found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
        return F.transform(
            F.filter(found, lambda m: m["value"].isNotNull()),
            lambda m, i: F.struct(
                F.lit(kind).alias("kind"),
                i.alias("pos"),
                F.length(m["gap"]).alias("gap"),
                m["value"].alias("value"),
                F.right(m["gap"], F.lit(CONTEXT)).alias("before"),
            ),
        )

    rows = docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text")
    # Every format needs a digit or an @, except for secrets.
    rows = rows.where(text.rlike("[0-9@]") | text.rlike(PATTERNS["secret"]))
    found = rows.select("doc_id", "text_key", F.explode(F.concat(*(matches(*p) for p in PATTERNS.items()))).alias("m"))
    # One exchange serves the repeated rows, the positions and the later summary of each document.
    own = ["doc_id", "text_key"]
    found = found.select(*own, "m.*").repartition(*own).dropDuplicates([*own, "kind", "pos"])
    in_order = Window.partitionBy(*own, "kind").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("value")).over(in_order)
    return found.select(*own, "kind", (end - F.length("value")).alias("start"), end.alias("end"), "value", "before")


def seeds(found: DataFrame) -> DataFrame:
    """``found`` with ``label``: 1 and 0 where the format or the context leaves no doubt, else NULL."""
    value, digits = F.col("value"), features()["digits"]
    number = F.when(
        (value.rlike(r"^[0-9]+(?:[ -][0-9]+)*$") & is_exact(F.lit("card"), value))
        | is_exact(F.lit("ip"), value)
        | (value.startswith("+") & is_exact(F.lit("phone"), value)),
        1,
    ).when(digits < 7, 0)
    secret = F.when(F.col("before").rlike(_CREDENTIAL), 1).when(digits == 0, 0)
    return found.withColumn("label", F.when(F.col("kind") == "number", number).when(F.col("kind") == "secret", secret))


@dataclass
class SpanModel:
    """Boosted trees and the least probability that selects a span."""

    trees: GBTClassificationModel
    threshold: float

    def probability(self, found: DataFrame) -> DataFrame:
        """``found`` with the column ``chance``."""
        scored = self.trees.transform(_assembled(_with_features(found)))
        return scored.withColumn("chance", vector_to_array("probability")[1]).select(*found.columns, "chance")


def _with_features(found: DataFrame) -> DataFrame:
    return found.withColumns({f"feature_{name}": value.cast("double") for name, value in features().items()})


def _assembled(rows: DataFrame) -> DataFrame:
    columns = [f"feature_{name}" for name in features()]
    return VectorAssembler(inputCols=columns, outputCol="features").transform(rows)


def fitted_spans(found: DataFrame, precision: float = PRECISION) -> SpanModel | None:
    """A model of all clear candidates in ``found``, or None if they don't hold both classes.

    One in five, chosen by a hash, is held out to calibrate the threshold; the trees are fitted on the others.
    """
    clear = seeds(found.where(~F.col("kind").isin(*EXACT))).where("label is not null")
    clear = _with_features(clear.withColumn("held_out", F.pmod(F.xxhash64("value", "before"), F.lit(5)) == 0))
    # Candidates with equal features are one row that weighs as much as all of them.
    alike = ["held_out", "label", *(c for c in clear.columns if c.startswith("feature_"))]
    groups = clear.groupBy(*alike).agg(F.count("*").cast("double").alias("weight")).orderBy(*alike)
    groups = _assembled(settled(groups, "clear"))
    fit_on = groups.where(~F.col("held_out"))
    if fit_on.select("label").distinct().count() < 2:
        return None
    model = SpanModel(GBTClassifier(maxIter=8, maxDepth=3, seed=7, weightCol="weight").fit(fit_on), 0.5)
    # At most a hundred probabilities are told apart.
    held_out = model.trees.transform(groups.where("held_out"))
    steps = held_out.groupBy(F.floor(vector_to_array("probability")[1] * 100).alias("step"))
    counts = sorted(steps.agg(F.sum(F.col("label") * F.col("weight")), F.sum("weight")).collect(), reverse=True)
    right = total = 0
    for step, hits, n in counts:
        right, total = right + hits, total + n
        if right >= precision * total:
            model.threshold = max(0.5, step / 100) if step < 50 else step / 100
    return model


def personal_spans(docs: DataFrame) -> DataFrame:
    """``(doc_id, text_key, kind, start, end, exact)`` for all personal data in ``docs``.

    ``exact`` marks spans of an exact format; they all count, and may overlap if
    their kinds differ.  An added span (``number`` or ``secret``) never overlaps an exact one
    or lies inside another.  Repeated rows count once.
    """
    found = settled(candidates(docs), "candidates")
    exact = found.where(is_exact(F.col("kind"), F.col("value"))).select("doc_id", "text_key", "kind", "start", "end", F.lit(True).alias("exact"))
    model = fitted_spans(found)
    if model is None:
        return exact
    loose = model.probability(found.where(~F.col("kind").isin(*EXACT)))
    loose = loose.where(F.col("chance") >= model.threshold).select(*exact.columns[:-1], F.lit(False).alias("exact"))
    own = Window.partitionBy("doc_id", "text_key")
    earlier = own.orderBy("start", F.desc("exact"), F.desc("end"), "kind").rowsBetween(Window.unboundedPreceding, -1)
    later = own.orderBy(F.desc("start"), "exact", "end", F.desc("kind")).rowsBetween(Window.unboundedPreceding, -1)
    every = exact.union(loose).withColumns(
        {
            "exact_before": F.max(F.when(F.col("exact"), F.col("end"))).over(earlier),
            "any_before": F.max("end").over(earlier),
            "exact_after": F.min(F.when(F.col("exact"), F.col("start"))).over(later),
        }
    )
    free = (
        (F.coalesce("exact_before", F.lit(0)) <= F.col("start"))
        & (F.coalesce("any_before", F.lit(0)) < F.col("end"))
        & (F.coalesce("exact_after", "end") >= F.col("end"))
    )
    return every.where(F.col("exact") | free).select(exact.columns)


def personal_data(docs: DataFrame) -> DataFrame:
    """``(doc_id, spans)`` for every row of ``docs``; ``spans`` lists kind, start, end and exact in text order.

    Positions count characters, and ``end`` is exclusive.  NULL and empty texts have no
    spans.  Repeated rows get the same spans each.  Other columns are ignored.
    """
    rank = F.array_position(F.array(*(F.lit(k) for k in PATTERNS)), F.col("kind"))
    spans = (
        personal_spans(docs)
        .groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
        .agg(F.sort_array(F.collect_list(F.struct("start", rank.alias("rank"), "end", "kind", "exact"))).alias("spans"))
    )
    rows = docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"))
    joined = rows.join(spans, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")), "left")
    return joined.select("doc_id", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each of the sorted ``spans`` replaced by its kind in brackets; of overlapping ones the first."""
    nothing = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("done"))

    def add(state: Column, span: Column) -> Column:
        ahead = F.substr(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        longer = F.struct(span["end"].alias("at"), F.concat(state["done"], ahead, F.lit("["), span["kind"], F.lit("]")).alias("done"))
        return F.when(span["start"] >= state["at"], longer).otherwise(state)

    return F.aggregate(spans, nothing, add, lambda state: F.concat(state["done"], F.substr(text, (state["at"] + 1).cast("int"))))
