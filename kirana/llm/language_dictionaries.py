"""Language identification by compression.

Each language has a zstandard dictionary made of raw text.  A text belongs to
the language whose dictionary compresses it best; the result says how sure
that is, and narrow margins are marked as not reliable.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Bytes of text per language dictionary, and of each document in it.
DICTIONARY_BYTES = 112 * 1024
EXCERPT_BYTES = 512
#: Texts are compressed in parts of this size, all of them.
PART_BYTES = 4096
#: All texts are compressed at the fast level, those it leaves close at the thorough one.
FAST_LEVEL, THOROUGH_LEVEL = 1, 12
CLOSE = 0.04
#: Relative gain over the second-best language that makes a result reliable.
LEAST_MARGIN = 0.01

UNKNOWN = "und"


def learn_dictionaries(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, bytes]:
    """One raw-content dictionary per language of ``labelled``.

    Takes excerpts of a bounded sample: per language the ``DICTIONARY_BYTES /
    EXCERPT_BYTES`` texts that come first by hash, each at a place chosen by
    its hash.  Rows without text or language teach nothing.
    """
    n = DICTIONARY_BYTES // EXCERPT_BYTES
    text = F.col(text_col).cast("string")
    chosen = F.xxhash64(text)
    at = F.pmod(chosen, F.greatest(F.length(text) - EXCERPT_BYTES, F.lit(1))).cast("int") + 1
    excerpts = (
        labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
        .select(F.col(lang_col).cast("string").alias("lang"), chosen.alias("h"), F.substring(text, at, F.lit(EXCERPT_BYTES)).alias("excerpt"))
        .where(F.length(F.trim("excerpt")) > 0)
    )
    first = excerpts.dropDuplicates(["lang", "h"]).withColumn("k", F.row_number().over(Window.partitionBy("lang").orderBy("h"))).where(F.col("k") <= n)
    out: dict[str, list[str]] = {}
    for row in first.orderBy("lang", "h").toLocalIterator():
        out.setdefault(row.lang, []).append(row.excerpt)
    return {lang: "\n".join(parts).lower().encode()[:DICTIONARY_BYTES] for lang, parts in out.items()}


def _compressors(dictionaries: dict[str, bytes], level: int) -> list[zstandard.ZstdCompressor]:
    out = []
    for lang in sorted(dictionaries):
        content = zstandard.ZstdCompressionDict(dictionaries[lang], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        content.precompute_compress(level=level)
        out.append(zstandard.ZstdCompressor(dict_data=content, write_content_size=False, write_dict_id=False))
    return out


def compressed_sizes(text: str, compressors: list[zstandard.ZstdCompressor]) -> np.ndarray:
    """Bytes that the whole text, in lower case, takes under each dictionary."""
    data = text.lower().encode()
    total = np.zeros(len(compressors))
    for i in range(0, len(data), PART_BYTES):
        part = data[i : i + PART_BYTES]
        total += [len(c.compress(part)) for c in compressors]
    return total


def _sizes(text: str, fast: list[zstandard.ZstdCompressor], thorough: list[zstandard.ZstdCompressor]) -> np.ndarray:
    sizes = compressed_sizes(text, fast)
    if len(sizes) > 1:
        best, second = np.partition(sizes, 1)[:2]
        if second - best <= CLOSE * best:
            return compressed_sizes(text, thorough)
    return sizes


def identify_language(
    documents: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text",
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """(doc_id, lang_pred, score, reliable) for every row, after any ``extra`` columns.

    ``score`` is 1 for a clear winner and near 1 / languages for a tie.  Null
    texts, texts without a letter, and all texts when nothing was learned, are
    ``und`` with score 0.  Ties go to the first language by name.
    """
    extra = extra or {}
    langs = sorted(dictionaries)
    has_letter = F.coalesce(F.col(text_col).cast("string").rlike(r"\p{L}"), F.lit(False))
    given = documents.select(
        F.col(id_col).cast("long").alias("doc_id"), *(c.alias(k) for k, c in extra.items()),
        F.when(has_letter, F.col(text_col).cast("string")).alias("text"),
    )
    shared = documents.sparkSession.sparkContext.broadcast(dictionaries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = [_compressors(shared.value, level) for level in (FAST_LEVEL, THOROUGH_LEVEL)]
        for batch in batches:
            names, scores, sure = [], [], []
            for value in batch.column(batch.num_columns - 1):
                text = value.as_py()
                if text is None or not langs:
                    names.append(UNKNOWN), scores.append(0.0), sure.append(False)
                    continue
                sizes = _sizes(text, *compressors)
                best = int(sizes.argmin())
                others = np.delete(sizes, best)
                names.append(langs[best])
                scores.append(float(1 / np.exp(np.maximum(sizes[best] - sizes, -700)).sum()))
                sure.append(not len(others) or bool(others.min() - sizes[best] > LEAST_MARGIN * sizes[best]))
            columns = [batch.column(i) for i in range(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(sure, pa.bool_())],
                [*batch.schema.names[:-1], "lang_pred", "score", "reliable"],
            )

    schema = given.drop("text").schema.add("lang_pred", "string").add("score", "double").add("reliable", "boolean")
    return given.mapInArrow(run, schema)
