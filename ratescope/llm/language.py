"""Language of a text, by how well samples of each language help to compress it.

A compressor that knows a language's frequent words and word endings needs fewer bytes for a text in that language. Each
language gets a zstandard dictionary of short pieces of its documents. A text is compressed with every dictionary, and the
smallest result names its language. Letters alone count: case, digits, marks and white space are levelled out first.

A text is compressed in pieces, so that a long one is judged by the dictionaries throughout and not by its own repetitions.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNDETERMINED = "und"
RESULT = "lang_pred string, score double, accepted boolean"
_BETWEEN_WORDS = re.compile(r"[\W\d_]+")
_PIECE = 2000  # bytes of a text that are compressed at a time
_LEVEL = 5


def letters(text: str) -> str:
    """The text's words in lower case, a space between each two."""
    return _BETWEEN_WORDS.sub(" ", text.lower()).strip()


def language_samples(labelled: DataFrame, samples: int = 320, chars: int = 50, places: int = 4) -> dict[str, bytes]:
    """A dictionary of at most ``samples`` pieces of ``chars`` characters for each value of ``lang``.

    Every document with a text and a language offers pieces from ``places`` places that its text's hash picks. Each piece falls
    into one of ``samples`` drawers of its language, and a drawer keeps the piece with the smallest hash. So the sample is spread
    over all documents, equal texts offer the same pieces, and the driver gets a bounded number of them for each language.
    """
    offered = labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0)).select(
        "lang", "text", F.explode(F.array(*[F.xxhash64("text", F.lit(k)) for k in range(places)])).alias("key")
    )
    start = F.pmod("key", F.greatest(F.length("text") - chars, F.lit(1))).cast("int") + 1
    kept = (
        offered.select("lang", "key", F.pmod(F.shiftright("key", 32), F.lit(samples)).alias("drawer"), F.substring("text", start, F.lit(chars)).alias("piece"))
        .groupBy("lang", "drawer")
        .agg(F.min_by("piece", F.struct("key", "piece")).alias("piece"))
    )
    pieces: dict[str, list[str]] = {}
    for lang, _, piece in sorted(kept.collect()):
        pieces.setdefault(lang, []).append(letters(piece))
    return {lang: " ".join(found).encode("utf-8", "replace") for lang, found in pieces.items()}


def _compressors(samples: dict[str, bytes]) -> list:
    import zstandard

    made = []
    for content in samples.values():
        known = zstandard.ZstdCompressionDict(content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        known.precompute_compress(level=_LEVEL)
        made.append(zstandard.ZstdCompressor(level=_LEVEL, dict_data=known, write_content_size=False, write_dict_id=False))
    return made


def language(text: Column, samples: dict[str, bytes], least_margin: float = 0.01) -> Column:
    """lang_pred: the language whose dictionary leaves the fewest bytes, the first in the alphabet among equals; ``und`` if the
    text is null or holds no letter, or if no language is known. score: from 0 to 1, how far the others are behind; equal ones share it.
    accepted: whether the second best needs more bytes by the share ``least_margin`` at least; a lone language is always accepted."""
    samples = dict(sorted(samples.items()))
    names = list(samples)

    @F.pandas_udf(RESULT)
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = _compressors(samples)
        for texts in batches:
            rows = []
            for text in texts:
                words = letters(text) if text else ""
                if not names or not any(map(str.isalpha, words)):
                    rows.append((UNDETERMINED, 0.0, False))
                    continue
                content = words.encode("utf-8", "replace")
                parts = [content[k : k + _PIECE] for k in range(0, len(content), _PIECE)]
                sizes = np.array([sum(len(c.compress(p)) for p in parts) for c in compressors], float)
                best = int(sizes.argmin())
                behind = np.sort(sizes - sizes[best])
                share = 1 / np.exp(-behind / (1 + 0.01 * sizes[best])).sum()
                rows.append((names[best], float(share), bool(len(sizes) == 1 or behind[1] >= max(1, least_margin * sizes[best]))))
            yield pd.DataFrame(rows, columns=["lang_pred", "score", "accepted"])

    return judge(text)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them.

    held_out marks the other quarter, chosen by a checksum of the id, whose languages were not seen: on these rows the prediction can
    be measured. A repeated row is judged as often as it stands there; an empty table gives no rows. Columns: doc_id, held_out,
    lang_pred, score, accepted.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang").withColumn(
        "held_out", F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    )
    samples = language_samples(docs.where(~F.col("held_out")))
    return docs.select("doc_id", "held_out", language(F.col("text"), samples).alias("found")).select("doc_id", "held_out", "found.*")
