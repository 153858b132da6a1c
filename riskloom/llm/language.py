"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's training sample. Each phrase can be encoded
as an offset into that sample, so phrase count times the log of the sample length estimates the cross-entropy. The
language with the lowest estimate is predicted. Text is lowercased, and each run of non-letters becomes one gap symbol.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    ceil,
    col,
    explode,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from riskloom.llm.arrays import decode_texts, lengths_to_offsets, iter_text_batches
from riskloom.llm.suffix_automaton import (
    PADDING,
    build_parsing_table,
    find_phrase_starts,
)
from riskloom.storage import checkpoint_with_count

UNDETERMINED = "und"

# Reserved symbols shared by all languages. Letter symbols start at _FIRST_LETTER.
_GAP, _UNSEEN_LETTER, _FIRST_LETTER = 1, 2, 3
# Larger alphabets map several letters to one symbol, which bounds the size of the parsing table.
_MAX_LETTER_SYMBOLS = 61

_EXCERPT_CHARS = 128
_BATCH_BYTES = 2**21
_HASH_RANGE = 2**32


class LanguageModel(NamedTuple):
    """Fitted model for one language: its letters by descending frequency, parsing table and training sample length."""

    name: str
    letters: np.ndarray
    table: np.ndarray
    sample_length: int


def fit_language_models(
    df: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    sample_chars: int = 32_000,
    total_sample_chars: int = 1_000_000,
) -> list[LanguageModel]:
    """Build one suffix automaton per label and return the models sorted by label.

    Training uses a bounded sample of short excerpts from many documents: at most `sample_chars` per language and
    `total_sample_chars` overall. A model needs at most 256 bytes per sampled character. Sampling depends only on the
    text content, and duplicate texts count once. Rows with a null label or no letters are ignored.
    """
    labelled = df.select(
        col(label_column).cast("string").alias("name"), col(text_column).alias("text")
    )
    labelled = labelled.where(col("name").isNotNull() & col("text").rlike(r"\p{L}"))
    labelled = labelled.withColumn("draw", pmod(xxhash64("text"), lit(_HASH_RANGE)))
    doc_counts, n_languages = checkpoint_with_count(
        labelled.groupBy("name").agg(approx_count_distinct("draw").alias("n"))
    )
    if n_languages * _EXCERPT_CHARS > total_sample_chars:
        raise ValueError(f"{n_languages} languages need a larger total_sample_chars")
    sample_length = min(sample_chars, total_sample_chars // max(n_languages, 1))

    # Oversample by 2x, since collapsing non-letters and deduplicating boilerplate both shrink the sample.
    n_excerpts = 2 * sample_length // _EXCERPT_CHARS
    sampled = labelled.join(broadcast(doc_counts), "name").where(
        col("draw") < n_excerpts * _HASH_RANGE / col("n")
    )
    positions = transform(
        sequence(lit(1), length("text"), lit(_EXCERPT_CHARS)),
        lambda position: struct(
            xxhash64("draw", position).alias("order"), position.alias("place")
        ),
    )
    positions = F.slice(
        sort_array(positions), 1, ceil(n_excerpts / col("n")).cast("int")
    )["place"]
    excerpts = sampled.select("name", "text", explode(positions).alias("place"))
    excerpts = excerpts.select(
        "name", substring("text", col("place"), _EXCERPT_CHARS).alias("excerpt")
    ).distinct()

    def build_model(group: pa.Table) -> pa.Table:
        texts = decode_texts(
            group.sort_by([("order", "ascending"), ("excerpt", "ascending")])["excerpt"]
        )
        code_points = _encode_texts([" ".join(texts)], _letter_code_points())[0][
            :sample_length
        ]
        letters, counts = np.unique(
            code_points[code_points != _GAP], return_counts=True
        )
        letters = letters[np.argsort(-counts, kind="stable")]
        symbols = _to_symbols(code_points, letters)
        table = build_parsing_table(
            symbols.tolist(), _FIRST_LETTER + min(len(letters), _MAX_LETTER_SYMBOLS)
        )
        return pa.table(
            {
                "name": group["name"][:1],
                "letters": [letters.astype(np.uint32).tobytes()],
                "table": [table.tobytes()],
                "n_states": [len(table)],
                "sample_length": [len(symbols)],
            }
        )

    schema = "name string, letters binary, table binary, n_states bigint, sample_length bigint"
    models = (
        excerpts.withColumn("order", xxhash64("excerpt"))
        .groupBy("name")
        .applyInArrow(build_model, schema)
    )
    return [
        LanguageModel(
            row.name,
            np.frombuffer(row.letters, np.uint32),
            np.frombuffer(row.table, np.min_scalar_type(row.n_states)).reshape(
                row.n_states, -1
            ),
            row.sample_length,
        )
        for row in sorted(models.collect())
        if row.letters
    ]


def predict_language(text: Column, models: Sequence[LanguageModel]) -> Column:
    """Return the output columns of `identify_languages` as a single struct column."""

    @arrow_udf("lang_pred string, score double, match_length double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        parser = None
        for texts in batches:
            parser = parser or _CrossParser(models)
            yield pa.concat_arrays(
                [
                    parser.predict(decode_texts(chunk))
                    for chunk in iter_text_batches(texts, _BATCH_BYTES)
                ]
            )

    return predict(text)


def identify_languages(
    df: DataFrame, models: Sequence[LanguageModel], text_column: str = "text"
) -> DataFrame:
    """Add language prediction columns, computed independently for each row from its full text. Needs no shuffle.

    lang_pred:    the language with the lowest cross-entropy (first on ties); `und` if the text is null or has no letters.
    score:        from 0 to 1, the prediction's normalized likelihood times the fraction of symbols that extend a match.
    match_length: the prediction's mean phrase length in symbols; near 1 for an unknown script, 0 with no letters.

    If `models` is empty, every text is `und` with score 0, and texts with letters have a null `match_length`.
    All input rows are preserved, including duplicates. Existing columns with the output names are overwritten.
    """
    prediction = predict_language(col(text_column), models)
    return df.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "match_length")}
    )


class _CrossParser:
    """Cross-parses texts against every language model, after mapping code points to a compact shared alphabet."""

    def __init__(self, models: Sequence[LanguageModel]) -> None:
        self._languages = models
        alphabet = np.unique(
            np.concatenate(
                [np.arange(_FIRST_LETTER), *(model.letters for model in models)]
            )
        )
        self._codes = np.where(
            _letter_code_points() == _GAP, _GAP, _UNSEEN_LETTER
        ).astype(np.min_scalar_type(len(alphabet)))
        self._codes[alphabet[_FIRST_LETTER:]] = np.arange(_FIRST_LETTER, len(alphabet))
        self._symbols = [_to_symbols(alphabet, model.letters) for model in models]

    def predict(self, texts: Sequence[str]) -> pa.StructArray:
        codes, lengths = _encode_texts(texts, self._codes)
        has_letters = lengths > 1
        labels = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        match_length = np.where(has_letters, np.nan, 0.0)
        if self._languages and has_letters.any():
            phrase_counts = self._count_phrases(codes, lengths)[:, has_letters]
            bits = phrase_counts * np.log2(
                [[model.sample_length] for model in self._languages]
            )
            best_index = bits.argmin(axis=0)
            phrase_rate = (
                phrase_counts[best_index, np.arange(len(best_index))]
                / lengths[has_letters]
            )
            labels[has_letters] = np.array(
                [model.name for model in self._languages], object
            )[best_index]
            score[has_letters] = (1 - phrase_rate) / np.exp2(
                bits.min(axis=0) - bits
            ).sum(axis=0)
            match_length[has_letters] = 1 / phrase_rate
        columns = [
            pa.array(labels, pa.string()),
            pa.array(score),
            pa.array(match_length, from_pandas=True),
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "score", "match_length"]
        )

    def _count_phrases(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return phrase counts with shape (n_languages, n_texts)."""
        delimited = np.insert(codes, np.cumsum(lengths), PADDING)
        starts = lengths_to_offsets(lengths + 1)
        pairs = zip(self._languages, self._symbols, strict=True)
        parses = (
            find_phrase_starts(model.table, symbols[delimited])
            for model, symbols in pairs
        )
        return np.array(
            [np.add.reduceat(is_start, starts, dtype=np.int64) for is_start in parses]
        )


def _letter_code_points() -> np.ndarray:
    """Build a code point lookup table that maps letters to themselves and everything else to the gap symbol."""
    code_points = np.arange(0x110000, dtype=np.uint32)
    return np.where(
        np.strings.isalpha(code_points.view("U1")), code_points, np.uint32(_GAP)
    )


def _encode_texts(
    texts: Sequence[str], code_lookup: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated codes and each text's encoded length, with single gaps around and between words."""
    lowercased = [f" {text.lower()} " for text in texts]
    starts = lengths_to_offsets(np.fromiter(map(len, lowercased), np.int64))
    codes = code_lookup.take(
        np.frombuffer("".join(lowercased).encode("utf-32-le"), np.uint32)
    )
    keep_mask = codes != _GAP
    keep_mask[1:] |= codes[:-1] != _GAP
    keep_mask[starts] = True
    return codes[keep_mask], np.add.reduceat(keep_mask, starts, dtype=np.int64)


def _to_symbols(code_points: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Map code points to the symbols of the language whose alphabet is `letters`. Padding and gaps are unchanged."""
    symbol_lookup = np.full(0x110000, _UNSEEN_LETTER, np.uint8)
    symbol_lookup[[PADDING, _GAP]] = PADDING, _GAP
    symbol_lookup[letters] = (
        _FIRST_LETTER + np.arange(len(letters)) % _MAX_LETTER_SYMBOLS
    )
    return symbol_lookup[code_points]
