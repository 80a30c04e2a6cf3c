"""Language identification by compression.

Each language has a dictionary of raw sample text. A text is coded by zstandard
with every dictionary; the one that gives the fewest bytes names the language.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnmart.llm.common import held_out, read, text_slices

DICTIONARY_BYTES = 110_000  # sample text for a language
SAMPLE_DOCUMENTS = 150  # documents that a language's sample is taken from at most
SAMPLE_CHARACTERS = 11_000  # of each of these; the rest of a longer text is left out of the sample
BLOCK = 4_000  # bytes coded at a time: within a longer block a text would serve as its own dictionary
LEVEL, SHORT_LEVEL = 5, 19
SHORT = 400  # shorter texts are coded with the slower, closer level
MARGIN = 0.01  # share of its bytes that the best language must save against the next

_OTHER = re.compile(rb"[\x00-\x60\x7b-\x7f]+")


def letters(text: str) -> bytes:
    """Lower-case words without digits and punctuation, so that layout does not count."""
    return _OTHER.sub(b" ", text.lower().encode()).strip()


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def learn(docs: DataFrame) -> dict[str, bytes]:
    """Sample text for each language of the documents that are not held out.

    The documents are those whose ids have the smallest hashes. Only hashes small
    enough for about twice as many documents as are wanted leave their task.
    """
    usable = docs.where(F.col("text").isNotNull() & F.col("lang").isNotNull() & ~held_out(F.col("doc_id")))
    usable = usable.select("lang", F.xxhash64("doc_id").alias("hash"), F.substring("text", 1, SAMPLE_CHARACTERS).alias("text"))
    sizes = usable.groupBy(F.col("lang").alias("of")).agg(F.count(F.lit(1)).alias("documents"))
    low = F.col("hash").cast("double") / 2.0**64 + 0.5 <= 2.0 * SAMPLE_DOCUMENTS / F.col("documents")
    order = Window.partitionBy("lang").orderBy("hash", "text")
    drawn = usable.join(F.broadcast(sizes), F.col("lang") == F.col("of")).where(low)  # one row per language
    rows = drawn.select("lang", "text", F.row_number().over(order).alias("n")).where(F.col("n") <= SAMPLE_DOCUMENTS).collect()
    samples: dict[str, list[bytes]] = {}
    for row in sorted(rows, key=lambda r: (r.lang, r.n)):
        samples.setdefault(row.lang, []).append(letters(row.text))
    return {lang: b" ".join(parts)[:DICTIONARY_BYTES] for lang, parts in samples.items() if any(parts)}


class Coder:
    """Coded sizes of a text with each language's dictionary."""

    def __init__(self, samples: dict[str, bytes]):
        self.by_level = {level: {lang: self._compressor(sample, level) for lang, sample in sorted(samples.items())} for level in (LEVEL, SHORT_LEVEL)}

    @staticmethod
    def _compressor(sample: bytes, level: int) -> zstandard.ZstdCompressor:
        dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=level)
        return zstandard.ZstdCompressor(level=level, dict_data=dictionary, write_content_size=False)

    def judge(self, text: str | None) -> tuple[str, float, bool]:
        """The language, a score from 0 to 1, and whether the margin is wide enough to rely on."""
        if text is None or not has_letter(text):
            return "und", 0.0, False
        coded = letters(text)
        level = SHORT_LEVEL if len(coded) < SHORT else LEVEL
        blocks = [coded[i : i + BLOCK] for i in range(0, len(coded), BLOCK)] or [b""]
        sizes = {lang: sum(len(c.compress(b)) for b in blocks) for lang, c in self.by_level[level].items()}
        if not sizes:
            return "und", 0.0, False
        best, *rest = sorted(sizes, key=sizes.get)
        # A byte saved makes a language 256 times as likely.
        score = 1 / (1 + sum(math.exp(-math.log(256) * min(90, sizes[lang] - sizes[best])) for lang in rest))
        margin = min((sizes[lang] / sizes[best] - 1 for lang in rest), default=1.0)
        return best, score, margin >= MARGIN


def identify(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``reliable`` for each row.

    Null texts and texts without a letter are ``und`` with score 0, as is all
    text if there are no samples. Ties go to the first language by name and are
    not reliable. Other columns are neither read nor returned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(samples)  # languages times DICTIONARY_BYTES

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(shared.value)
        for part, texts in text_slices(batches):
            found = [coder.judge(None if t is None else t.decode()) for t in texts]
            lang, score, reliable = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(lang), pa.array(score), pa.array(reliable)], ["doc_id", "lang_pred", "score", "reliable"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {kind}, lang_pred string, score double, reliable boolean")


def language_id_query(spark: SparkSession, folder: str) -> DataFrame:
    docs = read(spark, folder, "documents")
    return identify(docs, learn(docs)).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "reliable")
