"""Document fingerprints by threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range, and
the smallest hash in any case, so that short texts have a fingerprint too.  The
union of two sketches, cut by the same rule, is the sketch of the joined
shingle sets; and the share of a small document's hashes found in a large one
estimates containment, however unequal the two are.

Null text counts as empty.  A text of fewer than five words has one shingle, of
all its words.  Equal texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.tables import quantile_cuts, run_of

SHINGLE_WORDS = 5
#: One hash in so many is kept.
SCALE = 8


def words(text: Column) -> Column:
    """The text's words between ASCII white space."""
    return F.array_remove(F.split(F.translate(text, "\t\n\x0b\x0c\r", "     "), " "), "")


def sketch(text: Column, scale: int = SCALE) -> Column:
    """Sorted distinct shingle hashes below 1/``scale`` of the hash range, and the smallest one."""
    bound = -(2**63) + 2**64 // scale

    def hashes(word: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(word) - SHINGLE_WORDS, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(word, i + k) for k in range(SHINGLE_WORDS)]))

    def kept(found: Column) -> Column:
        low = F.filter(found, lambda h: h < F.lit(bound))
        return F.when(F.size(low) > 0, F.array_sort(F.array_distinct(low))).otherwise(F.array(F.array_min(found)))

    return _let(_let(words(F.coalesce(text, F.lit(""))), hashes), kept)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def merged(left: Column, right: Column, scale: int = SCALE) -> Column:
    """The sketch of two documents' shingles together."""
    bound = -(2**63) + 2**64 // scale
    both = F.array_sort(F.array_union(left, right))
    return _let(both, lambda b: F.filter(b, lambda h: (h < F.lit(bound)) | (h == F.get(b, F.lit(0)))))


def containment(left: Column, right: Column) -> Column:
    """Estimated share of the smaller document's shingles that the other one holds, 0 to 1."""
    return F.size(F.array_intersect(left, right)) / F.least(F.size(left), F.size(right)).cast("double")


def written(hashes: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), "")


def with_next(documents: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the row that follows in descending ``key``; the first row follows the last.

    Rows are cut into runs of the key, each sorted by a task of its own.  The
    row at a run's upper end is dealt to the run above as well, to follow its
    last row.  Nulls come last, and rows of equal key in the order of their hashes.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = quantile_cuts(documents, F.col(key), parts)
    last = documents.agg(F.max(key)).first()[0]
    run = run_of(F.col(key), cuts)
    end = F.lit(False) if last is None else F.coalesce(F.col(key) == F.lit(last), F.lit(False))
    # place: 0 a row of the run itself, 1 the top row of the run below, 2 the very first row after the very last.
    places = F.filter(
        F.array(
            F.struct(run.alias("run"), F.lit(0).alias("place")),
            F.when(F.col(key).isin(cuts), F.struct((run + 1).alias("run"), F.lit(1).alias("place"))),
            F.when(end, F.struct(F.lit(0).alias("run"), F.lit(2).alias("place"))),
        ),
        lambda p: p.isNotNull(),
    )
    dealt = documents.withColumn("_at", F.explode(places))
    order = Window.partitionBy("_at.run").orderBy("_at.place", F.col(key).desc_nulls_last(), F.xxhash64(*columns))
    following = {f"next_{c}": F.lead(c).over(order) for c in columns}
    return dealt.withColumns(following).where("_at.place = 0").drop("_at")


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of all texts, and of each text with its second half replaced from the next document.

    ``near_edited`` and ``near_next`` say how much of the fingerprint is found
    in that of the edited text and of the next document.
    """
    text = F.coalesce("text", F.lit(""))
    own = documents.select("doc_id", text.alias("text"), sketch(text).alias("hashes"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = (
        with_next(own, "doc_id", ["text", "hashes"])
        .withColumn("n_chars", F.char_length("text").cast("long"))
        .select(
            "doc_id", "n_chars", "hashes", "next_hashes",
            F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half)).alias("edited"),
        )
        .select("*", sketch(F.col("edited")).alias("edited_hashes"))
    )
    return edited.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        written(F.col("hashes")).alias("fingerprint"), written(F.col("edited_hashes")).alias("edited_fingerprint"),
        containment(F.col("hashes"), F.col("edited_hashes")).alias("near_edited"),
        containment(F.col("hashes"), F.col("next_hashes")).alias("near_next"),
    )
