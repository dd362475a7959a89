"""BPE encoding and decoding, accelerated by a precomputed lexicon of frequent words.

Spark computes word counts over the whole corpus. BPE merges are applied once to the most frequent words, and the
results are compiled into a minimal transducer that every executor memory-maps. Tasks look words up in this lexicon
and run the merges only on a miss, so the lexicon affects encoding speed but never the output.
"""

from dataclasses import dataclass, replace
from functools import lru_cache, partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parapet.kernels.arrays import offsets
from parapet.llm.frames import (
    Columns,
    get_list_offsets,
    map_chunks,
    lists_from_offsets,
    checkpoint_and_release,
    distribute_file,
    with_computed_columns,
)
from parapet.llm.lexicon import Lexicon, compile_lexicon
from parapet.llm.merges import MAX_SHORT_WORD_LENGTH, MergeRules, interleave
from parapet.llm.words import TokenizedBatch

MAX_LEXICON_WORDS = 100_000
_CHUNK_BYTES = 3 << 20


@lru_cache(maxsize=1)
def _rules(name: str) -> MergeRules:
    return MergeRules(Path(SparkFiles.get(name)).read_text("utf-8"))


@lru_cache(maxsize=1)
def _load_lexicon(name: str) -> Lexicon:
    return Lexicon(SparkFiles.get(name))


def _concat_lists(
    lists: pa.ListArray, indices: np.ndarray, bounds: np.ndarray
) -> pa.ListArray:
    """Concatenate the lists at ``indices`` into one list per pair of consecutive ``bounds``."""
    selected = lists.take(indices)
    return lists_from_offsets(get_list_offsets(selected)[bounds], selected.flatten())


@dataclass(frozen=True)
class BpeCodec:
    """Produces the same token ids as the ``tokenizers`` library, without added special tokens, truncation or padding.

    Stores only the names of two files that Spark distributes to every executor, including those that start later.
    """

    tokenizer_file: str
    lexicon_file: str

    @classmethod
    def load(cls, spark: SparkSession, tokenizer_path: str) -> "BpeCodec":
        """Create a codec with an empty lexicon from a local tokenizer JSON file."""
        codec = cls(
            distribute_file(spark, Path(tokenizer_path).read_bytes()),
            distribute_file(spark, compile_lexicon([])),
        )
        _rules(
            codec.tokenizer_file
        )  # Fail fast on an unsupported tokenizer, before any job starts.
        return codec

    def with_lexicon(
        self, docs_df: DataFrame, max_words: int = MAX_LEXICON_WORDS
    ) -> "BpeCodec":
        """Return a copy of this codec with a lexicon of up to ``max_words`` of the most frequent words in ``docs_df``.

        Words are selected by log-frequency bucket, because a top-k would collect k words from every task.
        """
        counts_df = map_chunks(
            docs_df.select("text"),
            self._count_words,
            "word STRING, n BIGINT",
            _CHUNK_BYTES,
        )
        short_words_df = counts_df.where(
            F.octet_length("word") <= MAX_SHORT_WORD_LENGTH
        )
        frequencies_df = checkpoint_and_release(
            short_words_df.groupBy("word").agg(
                F.floor(64 * F.log2(F.sum("n"))).alias("frequency")
            )
        )
        buckets = sorted(
            frequencies_df.groupBy("frequency").count().collect(), reverse=True
        )
        running_totals = zip(buckets, accumulate(size for _, size in buckets))
        cutoff = next(
            (
                frequency
                for (frequency, _), total in running_totals
                if total > max_words
            ),
            -1,
        )
        words = [
            row.word
            for row in frequencies_df.where(F.col("frequency") > cutoff).collect()
        ]
        ids = (
            _rules(self.tokenizer_file).merge(pa.array(words, pa.string())).to_pylist()
        )
        lexicon = compile_lexicon(zip(map(str.encode, words), ids))
        return replace(
            self, lexicon_file=distribute_file(docs_df.sparkSession, lexicon)
        )

    def encode(self, docs_df: DataFrame, with_decoded: bool = False) -> DataFrame:
        """Add the token ``ids`` of each row's full ``text``. If ``with_decoded``, add ``decoded`` in the same pass.

        Null text is treated as empty and yields no ids. A special token that appears literally in the text maps to its
        id. Rows are encoded independently. Existing output columns are overwritten, and all others pass through.
        """
        schema = "ids ARRAY<INT>" + ", decoded STRING" * with_decoded
        encode = partial(self._encode, with_decoded=with_decoded)
        return with_computed_columns(
            docs_df, encode, schema, F.col("text"), lot_bytes=_CHUNK_BYTES
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Add ``decoded``, the tokens of ``ids`` joined by spaces, matching ``tokenizers`` with no decoder configured.

        A null array is treated as empty. Null and out-of-vocabulary ids are skipped.
        """
        return with_computed_columns(
            encoded_df, self._decode, "decoded STRING", F.col("ids")
        )

    def _split(
        self, texts: pa.Array
    ) -> tuple[TokenizedBatch, np.ndarray, pa.DictionaryArray]:
        """Split on whitespace, then pre-tokenize each distinct chunk once. Return the chunks, word offsets and words."""
        chunks = TokenizedBatch(texts)
        words = _rules(self.tokenizer_file).words_of(
            chunks.vocabulary.view(pa.string())
        )
        return chunks, get_list_offsets(words), words.flatten().dictionary_encode()

    def _count_words(self, texts: pa.Array) -> Columns:
        chunks, bounds, words = self._split(texts)
        occurrences = np.repeat(np.bincount(chunks.codes), np.diff(bounds))
        return {
            "word": words.dictionary,
            "n": np.bincount(words.indices.to_numpy(), occurrences).astype(np.int64),
        }

    def _encode(self, texts: pa.Array, with_decoded: bool) -> Columns:
        chunks, bounds, words = self._split(texts)
        in_lexicon, ids = _load_lexicon(self.lexicon_file).look_up(words.dictionary)
        ids = interleave(
            in_lexicon,
            ids.filter(in_lexicon),
            _rules(self.tokenizer_file).merge(words.dictionary.filter(~in_lexicon)),
        )
        ids = _concat_lists(
            _concat_lists(ids, words.indices, bounds), chunks.codes, chunks.bounds
        )
        return {"ids": ids} | (self._decode(ids) if with_decoded else {})

    def _decode(self, ids: pa.Array) -> Columns:
        vocabulary = _rules(self.tokenizer_file).tokens
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = vocabulary.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(vocabulary)))
        )
        bounds = get_list_offsets(ids)
        if tokens.null_count:
            bounds = offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[bounds]
            tokens = tokens.drop_null()
        return {"decoded": pc.binary_join(lists_from_offsets(bounds, tokens), " ")}
