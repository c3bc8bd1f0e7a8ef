"""Find leaked credentials: strings that could be one, judged by a random forest."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sheetwright.llm.common import text_of

#: A run of key, password or path characters; one that holds a digit could be a key.
RUN = re.compile(r"(?<![\w/+.@-])[\w/+.@-]{8,}", re.ASCII)
DIGIT = re.compile(r"\d", re.ASCII)
#: Words that announce a credential.
CUES = ("password", "passwd", "pwd", "secret", "token", "key", "auth", "bearer", "credential")
#: A name with a cue, an assignment and its value: all between two quotes, or else all up to a space or the next ``&name=``.
ASSIGNED = re.compile(
    rf"(?:{'|'.join(CUES)})[\w.-]{{0,40}}[\"'`\])]{{0,3}}[ \t]{{0,8}}[=:]+>?[ \t]*"
    r"""(?:"([^"\n]+)"|'([^'\n]+)'|`([^`\n]+)`|["'`]*([^\s"'`](?:(?!&[\w.-]{1,40}=)\S)*))""",
    re.IGNORECASE,
)
#: Strings that are credentials by their format alone: cloud, code host, chat and payment keys.
KEY_FORMATS = re.compile(r"AKIA[0-9A-Z]{16}|gh[pousr]_\w{36}|xox[abpr]-[\w-]{10,}|sk_live_\w{16,}", re.ASCII)
#: Strings that are something else by their format: mail addresses, file and host names, dates, versions, plain numbers.
HARMLESS_FORMATS = re.compile(r"[\w.+-]+@[\w.-]+|[\w/-]+\.[a-z]{2,5}\.?|[\d./-]+[.,]?", re.ASCII)
#: What stands where a credential would: words for "fill this in", templates, and variables that the program reads.
PLACEHOLDER = re.compile(
    r"change.?me|example|sample|placeholder|dummy|redacted|your[_-]|x{4}|\*{4}|\$\{|\{\{|%\(|^<.*>$|^\$\w+$|environ|getenv|process\.env", re.IGNORECASE
)
REFERENCE = re.compile(r"[A-Za-z_]+\d{0,3}(?:\.[A-Za-z_]+\d{0,3})+(?:[(\[].*)?", re.ASCII)
FEATURES = (
    "length", "class changes", "digits", "capitals", "distinct characters", "dictionary coverage",
    "path separators", "cue before", "assigned", "cue near",
)
AROUND = 40


def candidates(text: str) -> list[tuple[int, int]]:
    """Start and end of every string that looks like a key, and of every value assigned to a name with a cue, whatever it holds."""
    found = {m.span() for m in RUN.finditer(text) if DIGIT.search(m[0])}
    for m in ASSIGNED.finditer(text):
        start, end = m.span(m.lastindex)
        if m.lastindex == 4:  # without quotes, what closes a list or a bracket is not part of the value
            end = start + len(m[4].rstrip("\"'`,;)]}>"))
        if start < end:
            found.add((start, end))
    return sorted(found)


def measure(text: str, start: int, end: int, dictionary: frozenset[str]) -> list[float]:
    """Features of the candidate ``text[start:end]``; see ``FEATURES``."""
    found = text[start:end]
    n = len(found)
    kinds = ["d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "o" for c in found]
    covered, k, lower = 0, 0, found.lower()
    while k < n - 3:
        size = next((s for s in range(min(12, n - k), 3, -1) if lower[k : k + s] in dictionary), 0)
        covered += size
        k += size or 1
    before, after = text[max(0, start - AROUND) : start].lower(), text[end : end + AROUND].lower()
    last = " ".join(re.findall(r"[^\W_]+", before)[-2:])
    return [
        float(min(n, 200)),
        sum(a != b for a, b in zip(kinds, kinds[1:])) / n,
        kinds.count("d") / n,
        kinds.count("u") / n,
        len(set(found)) / min(n, 64),
        covered / n,
        float(sum(map(found.count, "/."))),
        float(any(c in last for c in CUES)),
        float(before.rstrip(" \t\"'`>").endswith(("=", ":"))),
        float(any(c in before or c in after for c in CUES)),
    ]


def known_label(found: str, features: list[float]) -> int | None:
    """1 or 0 for a candidate whose format, or looks and assignment, settle what it is, else None."""
    if PLACEHOLDER.search(found) or REFERENCE.fullmatch(found) or HARMLESS_FORMATS.fullmatch(found):
        return 0
    if KEY_FORMATS.fullmatch(found):
        return 1
    assigned = features[FEATURES.index("cue before")] and features[FEATURES.index("assigned")]
    return 1 if assigned and RUN.fullmatch(found) and DIGIT.search(found) else None


def find_candidates(docs: DataFrame, dictionary: frozenset[str] = frozenset()) -> DataFrame:
    """Every string of every whole text that could be a credential.

    Returns ``doc_id``, ``start`` and ``end`` in code points, ``features`` and ``label`` (see :func:`known_label`), one row per
    string; texts without one, null and empty texts give no row. The strings themselves stay in the texts.
    """

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                text = text.as_py()
                for start, end in candidates(text):
                    features = measure(text, start, end, dictionary)
                    rows.append((doc_id, start, end, features, known_label(text[start:end], features)))
            columns = list(zip(*rows, strict=True)) or [()] * len(types)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], [*types])

    types = {
        "doc_id": pa.int64(), "start": pa.int32(), "end": pa.int32(), "features": pa.list_(pa.float64()), "label": pa.int32(),
    }
    own = docs.select(F.col("doc_id").cast("bigint"), text_of().alias("text"))
    return own.mapInArrow(found, "doc_id bigint, start int, end int, features array<double>, label int")


def train(findings: DataFrame, trees: int = 40, depth: int = 6, seed: int = 0) -> RandomForestClassificationModel | None:
    """A random forest from all findings with a ``label`` of 0 or 1 and ``features``; None without both labels."""
    labelled = findings.where("label in (0, 1)").select(
        F.col("label").cast("double").alias("label"), array_to_vector("features").alias("features")
    )
    if labelled.select("label").distinct().count() < 2:
        return None
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(labelled)


def judge(findings: DataFrame, model: RandomForestClassificationModel | None) -> DataFrame:
    """``doc_id``, ``start``, ``end``, ``probability`` and ``secret`` (0.5 or more) for every finding.

    Without a model nothing is ruled out: every finding has probability 0.5.
    """
    where = ("doc_id", "start", "end")
    if model is None:
        judged = findings.select(*where, F.lit(0.5).alias("probability"))
    else:
        judged = model.transform(findings.select(*where, array_to_vector("features").alias("features")))
        judged = judged.select(*where, vector_to_array("probability")[1].alias("probability"))
    return judged.withColumn("secret", F.col("probability") >= 0.5)
