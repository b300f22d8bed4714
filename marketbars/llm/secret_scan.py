"""Detect credentials in text, using a random forest to filter out hashes, identifiers and placeholders.

A broad regex extracts candidates. A random forest trained on labelled findings classifies each one by its
length, character class transitions, dictionary n-gram coverage, file path and surrounding context.
The trees are compiled into one SQL expression, so a scan is a single pass using only built-in functions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.reshape import prevent_inlining
from marketbars.llm.corpus import select_id_and_text
from marketbars.sources.workspace import stage

CANDIDATE_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+(?:==?(?![\w\"'=]))?"
CONTEXT_CHARACTERS = 40
DICTIONARY_WORDS = 5_000
MAX_TRAINING_ROWS = 20_000

_NGRAM_LENGTH = 4
# Context keywords and path substrings that make a candidate more or less likely to be a credential.
_SECRET_WORDS = (
    "secret",
    "token",
    "passw",
    "pwd",
    "key",
    "credential",
    "auth",
    "bearer",
)
_HARMLESS_WORDS = (
    "commit",
    "sha1",
    "sha256",
    "md5",
    "checksum",
    "digest",
    "etag",
    "uuid",
    "revision",
    "integrity",
)
_PLACEHOLDER_WORDS = (
    "example",
    "sample",
    "dummy",
    "placeholder",
    "changeme",
    "your",
    "xxxx",
)
_CONFIG_PATHS = (".env", "config", "settings", "credentials", "deploy")
_SAMPLE_PATHS = ("test", "example", "fixture", "docs/", ".lock")


@dataclass(frozen=True)
class SecretModel:
    """A trained model: dictionary n-grams (``pieces``) and one SQL expression per tree over the ``features`` array."""

    pieces: tuple[str, ...]
    trees: tuple[str, ...]

    def score(self, findings: DataFrame) -> DataFrame:
        """Add or replace ``probability``, the fraction of trees that classify the finding as a secret."""
        features = prevent_inlining(_build_feature_array(self.pieces)).alias("features")
        votes = F.aggregate(
            F.array(*map(F.expr, self.trees)), F.lit(0), lambda acc, vote: acc + vote
        )
        scored_row = (
            F.col("row").withField("probability", votes / len(self.trees)).alias("row")
        )
        return (
            findings.select(F.struct("*").alias("row"), features)
            .select(scored_row)
            .select("row.*")
        )


def find_candidates(documents: DataFrame, path_column: str = "source") -> DataFrame:
    """Return ``doc_id, path, start, value, before, after`` for each key-like token of 16 or more characters.

    ``start`` is a zero-based code point offset, and the context stops at the adjacent candidate.
    Null and empty texts produce no rows, long texts are not truncated, and duplicate rows are reported once.
    """
    texts_df = select_id_and_text(documents, path_column).toDF("doc_id", "text", "path")
    matches_df = texts_df.withColumn(
        "values",
        prevent_inlining(F.regexp_extract_all("text", F.lit(CANDIDATE_PATTERN), 0)),
    )
    gaps_and_version = F.struct(
        F.split("text", CANDIDATE_PATTERN).alias("gaps"),
        F.xxhash64("text").alias("version"),
    )
    split_df = matches_df.filter(F.size("values") > 0).select(
        "doc_id", "path", "values", F.inline(F.array(gaps_and_version))
    )
    exploded_df = split_df.select(
        "doc_id",
        "path",
        "version",
        "gaps",
        F.posexplode("values").alias("number", "value"),
    )
    before = F.get("gaps", F.col("number"))
    after = F.get("gaps", F.col("number") + 1)
    candidates_df = exploded_df.withColumns(
        {
            "before": F.right(before, F.lit(CONTEXT_CHARACTERS)),
            "after": F.left(after, F.lit(CONTEXT_CHARACTERS)),
            "advance": F.length(before) + F.length("value"),
        }
    )
    end = F.sum("advance").over(
        Window.partitionBy("doc_id", "path", "version").orderBy("number")
    )
    start = (end - F.length("value")).alias("start")
    return (
        candidates_df.drop("gaps")
        .distinct()
        .select("doc_id", "path", start, "value", "before", "after")
    )


def build_dictionary(documents: DataFrame, size: int = DICTIONARY_WORDS) -> list[str]:
    """Return the ``size`` most frequent words of four or more ASCII letters across the corpus, lowercased."""
    words = F.regexp_extract_all(
        "text", F.lit(f"[A-Za-z]{{{_NGRAM_LENGTH},{CONTEXT_CHARACTERS}}}"), 0
    )
    counts_df = (
        documents.select(F.explode(words).alias("word"))
        .groupBy(F.lower("word").alias("word"))
        .count()
    )
    return [
        row.word
        for row in counts_df.orderBy(F.desc("count"), "word").limit(size).collect()
    ]


def train_secret_model(
    labelled_findings: DataFrame,
    dictionary: Sequence[str],
    max_rows: int = MAX_TRAINING_ROWS,
    trees: int = 25,
    depth: int = 8,
    seed: int = 0,
) -> SecretModel:
    """Train a random forest on findings with the columns ``path, value, before, after, is_secret``.

    Training uses the ``max_rows`` distinct findings with the lowest hash. Rows with a null value or label are
    dropped. If only one class remains, the model always predicts it; with no rows, it flags every candidate.
    """
    ngrams = tuple(
        sorted(
            {
                ngram
                for word in dictionary
                for ngram in re.findall("(?=([a-z]{4}))", word.lower())
            }
        )
    )
    columns = ["path", "value", "before", "after", "is_secret"]
    valid_df = (
        labelled_findings.select(*columns)
        .dropna(subset=["value", "is_secret"])
        .distinct()
    )
    sample_df = valid_df.orderBy(F.xxhash64(*columns, F.lit(seed))).limit(max_rows)
    label = F.col("is_secret").cast("double").alias("label")
    train_df = stage(
        sample_df.select(
            array_to_vector(_build_feature_array(ngrams)).alias("features"), label
        ),
        "labelled-findings",
    )
    labels = {row.label for row in train_df.select("label").distinct().collect()}
    if len(labels) < 2:
        return SecretModel(ngrams, trees=("0" if labels == {0} else "1",))
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed).fit(
        train_df
    )
    debug_lines = [iter(tree.toDebugString.splitlines()[1:]) for tree in forest.trees]
    return SecretModel(ngrams, tuple(map(_tree_to_sql, debug_lines)))


def scan_secrets(
    documents: DataFrame,
    model: SecretModel,
    path_column: str = "source",
    min_probability: float = 0.5,
) -> DataFrame:
    """Return the output of ``find_candidates`` with a ``probability`` score and an ``is_secret`` flag.

    A null path is treated as an empty string, and other input columns are ignored.
    """
    scored_df = model.score(find_candidates(documents, path_column))
    return scored_df.withColumn("is_secret", F.col("probability") >= min_probability)


def _build_feature_array(ngrams: Sequence[str]) -> Column:
    path, value, before, after = (
        F.coalesce(name, F.lit("")) for name in ("path", "value", "before", "after")
    )
    length = F.greatest(F.length(value), F.lit(1))

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    def contains_any(text: Column, keywords: Sequence[str]) -> Column:
        return F.lower(text).rlike("|".join(map(re.escape, keywords)))

    line_prefix = F.substring_index(before, "\n", -1)
    features = [
        length,
        match_ratio("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        match_ratio(r"(.)(?=\1)"),
        match_ratio("[0-9]"),
        match_ratio("[A-Z]"),
        match_ratio("[^A-Za-z0-9]"),
        match_ratio("[0-9a-fA-F]"),
        _count_dictionary_ngrams(ngrams) / length,
        contains_any(value, _PLACEHOLDER_WORDS),
        contains_any(path, _CONFIG_PATHS),
        contains_any(path, _SAMPLE_PATHS),
        contains_any(line_prefix, _SECRET_WORDS),
        contains_any(
            F.concat_ws(" ", line_prefix, F.substring_index(after, "\n", 1)),
            _HARMLESS_WORDS,
        ),
        before.rlike("[=:] *[\"']?\\z"),
        after.rlike("^[\"']"),
    ]
    return F.array(*[feature.cast("double") for feature in features])


def _count_dictionary_ngrams(ngrams: Sequence[str]) -> Column:
    """Count overlapping dictionary n-grams in ``value``. N-grams contain only letters, so they need no SQL escaping."""
    in_list_sql = ", ".join(f"'{ngram}'" for ngram in ("", *ngrams))
    value_ngrams_sql = f"regexp_extract_all(lower(coalesce(value, '')), '(?=([a-z]{{{_NGRAM_LENGTH}}}))')"
    return F.expr(
        f"size(filter({value_ngrams_sql}, piece -> piece IN ({in_list_sql})))"
    )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Consume one subtree of ``toDebugString`` output (a leaf or an ``If``/``Else`` split) and return it as SQL."""
    line = next(lines).strip()
    if line.startswith("Predict:"):
        return str(round(float(line.split()[1])))
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"if(features[{feature}] <= {threshold}D, {left_sql}, {right_sql})"
