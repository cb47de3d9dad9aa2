"""Frequency vocabularies of the four category labels, and encoding with them.

A vocabulary ranks the labels of each column by how many rows carry them, most frequent
first, ties broken by the label's UTF-8 bytes; the rank, as a double, is the label's index.
Counting is one partial aggregation, so a label on half of all rows costs one row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.labels import label_columns
from clicktrail.operators.extract import with_flat
from clicktrail.operators.joins import join_on_keys, join_sized_keys
from clicktrail.operators.ranking import row_numbers
from clicktrail.schemas import LABEL_COLUMNS
from clicktrail.session import materialize

VOCAB_COLUMNS = ["column_name", "label", "n", "label_index"]


def category_labels(flat: DataFrame, keep: Sequence[str] = ("id_binary",)) -> DataFrame:
    """The four labels of every flat event, a missing label written as ``'0'``."""
    labels = label_columns()
    return flat.select(*keep, *[labels[c].alias(c) for c in LABEL_COLUMNS])


def label_counts(
    labeled: DataFrame,
    group_cols: Sequence[str] = (),
    weight: str | None = None,
    columns: Sequence[str] = LABEL_COLUMNS,
) -> DataFrame:
    """Rows per (column_name, label), optionally per group and weighted by a count column."""
    long = labeled.unpivot(
        [*group_cols, *([weight] if weight else [])], list(columns), "column_name", "label"
    )
    n = F.sum(weight) if weight else F.count(F.lit(1))
    return long.groupBy(*group_cols, "column_name", "label").agg(n.cast("bigint").alias("n"))


def rank_vocabulary(counts: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Index labels 0..k-1 per column (and group) by count descending, then label bytes.

    ``counts`` is stored once, so ranking doesn't count again.
    """
    keys = [*group_cols, "column_name"]
    ranked = row_numbers(materialize(counts, "label-counts"), [F.desc("n"), F.asc("label")], keys, "_rank")
    index = (F.col("_rank") - 1).cast("double").alias("label_index")
    return ranked.select(*group_cols, "column_name", "label", "n", index)


def fit_category_index(flat: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Fit the vocabulary over every flat row, anonymous rows and repeats included."""
    labeled = category_labels(flat, keep=tuple(group_cols))
    return rank_vocabulary(label_counts(labeled, group_cols), group_cols)


def encode_labels(
    df: DataFrame, vocab: DataFrame, columns: Sequence[str] = LABEL_COLUMNS, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Replace each label column of ``df`` by its index in ``vocab`` (a double).

    A label missing from the vocabulary gets the number of labels of that column (per group
    when ``group_cols`` are given). The vocabulary knows how frequent each label is, so rows of
    frequent labels are shared out to several tasks; a small vocabulary is broadcast by Spark as
    any small table is. ``vocab`` is read once for each column: store it first.
    """
    sizes = vocab.groupBy(*group_cols).pivot("column_name", list(columns)).agg(F.count(F.lit(1)).cast("double"))
    if group_cols:  # one row for each group (batch date) of this run
        sizes = F.broadcast(sizes.select(*group_cols, *[F.col(c).alias(f"_size_{c}") for c in columns]))
        out = join_on_keys(df, sizes, group_cols, "left")
    else:
        found = sizes.first() or {}
        out = df.withColumns({f"_size_{c}": F.lit(found[c] if found else None).cast("double") for c in columns})
    for c in columns:
        labels = vocab.where(F.col("column_name") == c)
        labels = labels.select(*group_cols, F.col("label").alias(c), "n", F.col("label_index").alias("_index"))
        out = join_sized_keys(out, labels, [*group_cols, c], "n", "left")
        out = out.withColumn(c, F.coalesce("_index", f"_size_{c}", F.lit(0.0))).drop("_index", f"_size_{c}")
    return out.select(*df.columns)


def encode_categories(flat: DataFrame) -> DataFrame:
    """Each event's four labels replaced by their indexes in a vocabulary fitted on ``flat``."""
    labeled = category_labels(flat)
    vocab = materialize(fit_category_index(flat), "vocabulary")
    return encode_labels(labeled, vocab).select("id_binary", *LABEL_COLUMNS)


def saved_vocabulary(saved: DataFrame) -> DataFrame:
    """A stored vocabulary in the fitted layout: column_name, label, n, label_index."""
    return saved.select(
        "column_name",
        "label",
        F.col("label_count").cast("bigint").alias("n"),
        F.col("label_index").cast("double").alias("label_index"),
    ).dropDuplicates(["column_name", "label"])


def encode_with_saved_vocab(flat: DataFrame, saved: DataFrame) -> DataFrame:
    """Each event's four labels encoded with a stored vocabulary instead of a fresh fit."""
    labeled = category_labels(flat)
    return encode_labels(labeled, saved_vocabulary(saved)).select("id_binary", *LABEL_COLUMNS)


def vocabulary_drift(fresh: DataFrame, saved: DataFrame) -> DataFrame:
    """Labels new since, gone since, and moved in rank from a stored vocabulary to a fresh fit."""
    old = saved_vocabulary(saved).select(
        "column_name", "label", F.col("label_index").alias("old_index"), F.col("n").alias("old_n")
    )
    new = fresh.select(
        "column_name", "label", F.col("label_index").alias("new_index"), F.col("n").alias("new_n")
    )
    both = old.join(new, ["column_name", "label"], "full_outer")
    status = (
        F.when(F.col("old_index").isNull(), "new")
        .when(F.col("new_index").isNull(), "gone")
        .when(F.col("old_index") != F.col("new_index"), "moved")
        .otherwise("same")
    )
    return both.select(
        "column_name", "label", "old_index", "new_index", "old_n", "new_n", status.alias("status")
    )


def unseen_label_rate(flat: DataFrame, saved: DataFrame) -> DataFrame:
    """Per label column, how many rows carry a label the stored vocabulary lacks."""
    counts = label_counts(category_labels(flat, keep=()))
    known = saved_vocabulary(saved).select("column_name", "label", F.lit(True).alias("_known"))
    marked = counts.join(known, ["column_name", "label"], "left")
    unseen = F.col("_known").isNull()
    out = marked.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("n_rows"),
        F.sum(F.when(unseen, F.col("n")).otherwise(0)).cast("bigint").alias("n_unseen"),
        F.count(F.when(unseen, F.lit(1))).cast("bigint").alias("distinct_unseen"),
    )
    return out.select(
        "column_name",
        "n_rows",
        "n_unseen",
        (F.col("n_unseen") / F.col("n_rows")).cast("double").alias("share"),
        "distinct_unseen",
    )


def duckdb_host(url: str) -> str:
    """DuckDB expression for the lower-case host of the URL in column ``url``."""
    return (
        rf"nullif(lower(regexp_replace(regexp_extract(regexp_replace({url}, '^\s+', ''), "
        r"'^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^:/?#\[\]]*)', 1), "
        r"'^\[|\]$', '', 'g')), '')"
    )


def _duckdb_labels(source: str = "flat") -> str:
    host = duckdb_host("referrer")
    return (
        "SELECT *, coalesce(device_family, '0') AS device, coalesce(os_family, '0') AS os, "
        f"coalesce(browser_family, '0') AS browser, coalesce({host}, '0') AS referral_label "
        f"FROM {source}"
    )


# Reference SQL (DuckDB): the four labels of every extracted event.
CATEGORY_LABELS_SQL = with_flat(
    f"SELECT id_binary, device, os, browser, referral_label FROM ({_duckdb_labels()})"
)

_DUCKDB_VOCAB = (
    f"labeled AS ({_duckdb_labels()}), "
    "counts AS (SELECT column_name, label, count(*) AS n FROM labeled "
    "UNPIVOT (label FOR column_name IN (device, os, browser, referral_label)) "
    "GROUP BY column_name, label), "
    "vocab AS (SELECT column_name, label, n, CAST(row_number() OVER (PARTITION BY column_name "
    "ORDER BY n DESC, label) - 1 AS DOUBLE) AS label_index FROM counts)"
)

# Reference SQL (DuckDB): the frequency vocabulary over all extracted events.
FIT_CATEGORY_INDEX_SQL = with_flat(f", {_DUCKDB_VOCAB} SELECT * FROM vocab")

_DUCKDB_SAVED = (
    "saved AS (SELECT DISTINCT column_name, label, label_index, label_count FROM saved_vocab), "
    "saved_size AS (SELECT column_name, count(*) AS k FROM saved GROUP BY column_name)"
)

# Reference SQL (DuckDB): labels encoded with the stored vocabulary, unseen ones as its size.
ENCODE_WITH_SAVED_VOCAB_SQL = with_flat(
    f", labeled AS ({_duckdb_labels()}), {_DUCKDB_SAVED} SELECT id_binary, "
    + ", ".join(
        f"CAST(coalesce((SELECT label_index FROM saved s WHERE s.column_name = '{c}' "
        f"AND s.label = l.{c}), (SELECT k FROM saved_size z WHERE z.column_name = '{c}')) "
        f"AS DOUBLE) AS {c}"
        for c in LABEL_COLUMNS
    )
    + " FROM labeled l"
)

# Reference SQL (DuckDB): drift between the stored vocabulary and a fresh fit.
VOCABULARY_DRIFT_SQL = with_flat(
    f", {_DUCKDB_VOCAB}, {_DUCKDB_SAVED} SELECT coalesce(s.column_name, v.column_name) "
    "AS column_name, coalesce(s.label, v.label) AS label, CAST(s.label_index AS DOUBLE) AS "
    "old_index, v.label_index AS new_index, s.label_count AS old_n, v.n AS new_n, "
    "CASE WHEN s.label IS NULL THEN 'new' WHEN v.label IS NULL THEN 'gone' "
    "WHEN s.label_index <> v.label_index THEN 'moved' ELSE 'same' END AS status "
    "FROM saved s FULL OUTER JOIN vocab v ON s.column_name = v.column_name AND s.label = v.label"
)

# Reference SQL (DuckDB): rows and distinct labels the stored vocabulary does not know.
UNSEEN_LABEL_RATE_SQL = with_flat(
    f", labeled AS ({_duckdb_labels()}), {_DUCKDB_SAVED}, "
    "long AS (SELECT column_name, label FROM labeled "
    "UNPIVOT (label FOR column_name IN (device, os, browser, referral_label))) "
    "SELECT column_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM "
    "saved s WHERE s.column_name = l.column_name AND s.label = l.label)) AS n_unseen, "
    "CAST(n_unseen AS DOUBLE) / n_rows AS share, count(DISTINCT label) FILTER (WHERE NOT EXISTS "
    "(SELECT 1 FROM saved s WHERE s.column_name = l.column_name AND s.label = l.label)) "
    "AS distinct_unseen FROM long l GROUP BY column_name"
)


def labeled_duckdb_sql() -> str:
    """DuckDB select adding the four label columns to a ``flat`` relation."""
    return _duckdb_labels()


# Reference SQL (DuckDB): labels encoded with a vocabulary fitted on all extracted events.
ENCODE_CATEGORIES_SQL = with_flat(
    f", {_DUCKDB_VOCAB} SELECT id_binary, "
    + ", ".join(
        f"(SELECT label_index FROM vocab v WHERE v.column_name = '{c}' AND v.label = l.{c}) AS {c}"
        for c in LABEL_COLUMNS
    )
    + " FROM labeled l"
)
