"""Mix sources to target weights: rake token shares to several marginals, then sample documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sheetwright.llm.common import cut, text_of

DIMENSIONS = ("source", "lang", "topic")
UNKNOWN = "(none)"


def layout_topic(text: Column) -> Column:
    """A coarse topic from how a text is set: ``table``, ``figures``, ``list`` or ``prose``.

    For corpora without a topic column. Tables have a bar for every ten words or
    fewer, figures a digit for every ten characters, and lists under eight words a line.
    """
    words, lines = F.regexp_count(text, F.lit(r"\S+")), F.length(text) - F.length(F.replace(text, F.lit("\n"))) + 1
    bars = F.length(text) - F.length(F.replace(text, F.lit("|")))
    digits = F.length(text) - F.length(F.translate(text, "0123456789", ""))
    return (
        F.when(bars * 10 >= words + 1, "table")
        .when(digits * 10 >= F.length(text) + 1, "figures")
        .when(words < 8 * lines, "list")
        .otherwise("prose")
    )


def flattened_targets(cells: DataFrame, power: float, keep: float) -> dict[str, DataFrame]:
    """How many tokens to draw of each value of every dimension, ``keep`` of all tokens in total.

    The draw is shared out by the values' token counts raised to ``power``: 1 keeps the proportions
    of the corpus, lower powers favour what is rare. A value that has fewer tokens than its share is
    drawn whole, and the others take up the rest. Returns a table of the dimension and ``target`` for each one.
    """
    pairs = F.array(*(F.struct(F.lit(name).alias("dimension"), F.col(name).alias("value")) for name in DIMENSIONS))
    values = cells.select(F.explode(pairs).alias("of"), "tokens").select("of.*", "tokens")
    sums = cut(values.groupBy("dimension", "value").agg(F.sum("tokens").cast("double").alias("has")))
    raised = F.pow("has", F.lit(power))
    totals = {r[0]: r[1:] for r in sums.groupBy("dimension").agg(F.sum("has"), F.sum(raised)).collect()}
    levels = {name: keep * total / weight for name, (total, weight) in totals.items()}

    def share() -> Column:
        known = [F.when(F.col("dimension") == name, F.lit(level)) for name, level in levels.items()]
        return raised * F.coalesce(*known, F.lit(0.0))

    moving = set(levels)
    for _ in range(30):
        if not moving:
            break
        # What lies under the level is drawn whole; the rest is shared out anew until that set stands still.
        whole = F.sum(F.when(share() >= F.col("has"), F.col("has")).otherwise(0.0))
        rest = F.sum(F.when(share() < F.col("has"), raised))
        for name, drawn, weight in sums.groupBy("dimension").agg(whole, rest).collect():
            if name in moving:
                before = levels[name]
                levels[name] = (keep * totals[name][0] - drawn) / weight if weight else before
                if levels[name] <= before * (1 + 1e-9):
                    moving.remove(name)
    target = F.least("has", share()).alias("target")
    return {name: sums.where(F.col("dimension") == name).select(F.col("value").alias(name), target) for name in DIMENSIONS}


def rake(cells: DataFrame, targets: dict[str, DataFrame], rounds: int = 12, tolerance: float = 0.01) -> DataFrame:
    """Fit a sampling probability for every cell by iterative proportional fitting.

    ``cells`` has the dimensions and ``tokens``, above 0; ``targets`` gives the tokens to draw (``target``) of every value
    of each dimension. Each step scales the cells of one dimension so that the expected tokens of each
    value meet its target, with probabilities of at most 1, until every factor is within
    ``tolerance`` of 1 or ``rounds`` are over. Returns the dimensions, ``tokens`` and ``probability``.
    """
    fitted = cells.withColumn("_p", F.lit(1.0))
    for name, wanted in targets.items():
        fitted = fitted.join(wanted.withColumnRenamed("target", f"_want_{name}"), name)
    fitted = cut(fitted)
    expected = F.sum(F.col("tokens") * F.least("_p", F.lit(1.0)))
    for _ in range(rounds):
        for name in targets:
            sums = fitted.groupBy(name).agg(expected.alias("_sum"))
            factor = F.col(f"_want_{name}") / F.col("_sum")
            fitted = fitted.join(sums, name).withColumn(f"_by_{name}", factor).drop("_sum")
            # The next dimension reads these rows twice, so without a cut the plan would double with each.
            fitted = cut(fitted.withColumn("_p", F.col("_p") * F.col(f"_by_{name}")))
        worst = fitted.agg(*(F.max(F.abs(F.col(f"_by_{name}") - 1)) for name in targets)).first()
        if max((x or 0.0) for x in worst) <= tolerance:
            break
    return fitted.select(*targets, "tokens", F.least("_p", F.lit(1.0)).alias("probability"))


def mix(docs: DataFrame, topic: Column | None = None, power: float = 0.7, keep: float = 0.7, seed: int = 0) -> DataFrame:
    """Sample about ``keep`` of all tokens so that source, language and topic meet flattened shares at once.

    Returns ``doc_id``, ``source``, ``lang``, ``topic``, ``n_tokens``, ``probability`` and ``sampled``,
    one row per input row. ``topic`` may be any expression over ``docs``; without it,
    :func:`layout_topic` sorts the texts. Whether a document is drawn depends on its id and
    ``seed`` alone, so a rerun draws the same and repeated rows are drawn together. Null sources, languages and topics
    form a value of their own; texts without words count as one token.
    """
    measured = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.col("source").cast("string"), F.lit(UNKNOWN)).alias("source"),
        F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"),
        F.coalesce((layout_topic(text_of()) if topic is None else topic).cast("string"), F.lit(UNKNOWN)).alias("topic"),
        F.greatest(F.regexp_count(text_of(), F.lit(r"\S+")), F.lit(1)).cast("bigint").alias("n_tokens"),
    )
    measured = cut(measured)
    cells = cut(measured.groupBy(*DIMENSIONS).agg(F.sum("n_tokens").alias("tokens")))
    fitted = rake(cells, flattened_targets(cells, power, keep))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    return (
        measured.join(fitted.drop("tokens"), list(DIMENSIONS))
        .select("doc_id", *DIMENSIONS, "n_tokens", "probability")
        .withColumn("sampled", draw < F.col("probability"))
    )


def sampled_documents(docs: DataFrame, power: float = 0.7, keep: float = 0.7, seed: int = 0) -> DataFrame:
    """The documents that :func:`mix` draws, whole rows unchanged. Rows with a null id go or stay together."""
    drawn = mix(docs, power=power, keep=keep, seed=seed).where("sampled").select(F.col("doc_id").alias("_drawn")).distinct()
    return docs.join(drawn, docs["doc_id"].eqNullSafe(drawn["_drawn"]), "left_semi")
