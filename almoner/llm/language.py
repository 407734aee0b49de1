"""Compression-based language identification: a text compresses best with the dictionary for its own language."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from almoner.llm.batches import set_default_arrow_batch_size
from almoner.llm.sampling import sample_passages

UNDETERMINED = "und"
SAMPLE_TEXTS = 512
SAMPLE_CHARACTERS = 512
MIN_MARGIN = 0.01
COMPRESSION_LEVEL = 6
# Compress in chunks of this size; otherwise back-references within a long text would outweigh the dictionary.
PART_BYTES = 2_048
PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)

LETTER_PATTERN = regex.compile(r"\p{L}")
ASCII_NOISE = bytes(
    code for code in range(128) if not (chr(code).isalpha() or chr(code).isspace())
)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one raw-content zstandard dictionary per language."""

    dictionaries: Mapping[str, bytes]

    def predict(self, text: Column | str, min_margin: float = MIN_MARGIN) -> Column:
        """Return a struct of `lang_pred`, `score` and `rejected`, using the full text as the only input.

        `score` is the margin: the fraction of bytes that the best language saves over the second
        best, or over no dictionary if the model has only one language. Below `min_margin` the text is
        `rejected` and `lang_pred` is unreliable. Ties go to the language that sorts first.
        Null texts, texts without letters, and all texts if the model is empty are rejected as
        `und` with score 0.
        """

        def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            languages = sorted(self.dictionaries)
            contents = [self.dictionaries[language] for language in languages] + [
                b""
            ] * (len(languages) == 1)
            compressors = [_create_compressor(content) for content in contents]

            def classify_text(text: str | None) -> tuple[str, float, bool]:
                if not (languages and text and LETTER_PATTERN.search(text)):
                    return UNDETERMINED, 0.0, True
                data = _normalize_text(text)
                chunks = [
                    data[start : start + PART_BYTES]
                    for start in range(0, len(data), PART_BYTES)
                ]
                compressed_sizes = [
                    sum(map(len, map(compressor.compress, chunks)))
                    for compressor in compressors
                ]
                best_index = min(
                    range(len(languages)), key=compressed_sizes.__getitem__
                )
                margin = max(
                    0.0, 1 - compressed_sizes.pop(best_index) / min(compressed_sizes)
                )
                return languages[best_index], margin, margin < min_margin

            for texts in batches:
                yield pa.array(
                    [classify_text(text.as_py()) for text in texts], PREDICTION_TYPE
                )

        column = col(text) if isinstance(text, str) else text
        return arrow_udf(classify, "lang_pred string, score double, rejected boolean")(
            column.cast("string")
        )


def fit_language_model(
    docs: DataFrame,
    max_passages: int = SAMPLE_TEXTS,
    max_chars: int = SAMPLE_CHARACTERS,
) -> LanguageModel:
    """Fit a model on `(lang, text)`, sampling up to `max_passages` passages of up to `max_chars` per language.

    Rows with a null language or no text are ignored, and duplicate texts count once.
    """
    labelled = docs.selectExpr("string(lang) AS label", "string(text) AS text")
    sample = sample_passages(labelled, max_passages, max_chars)
    contents = {
        language: _normalize_text(" ".join(passages))
        for language, passages in sample.items()
    }
    # Truncate dictionaries to the median size, since a larger one compresses any text better.
    sizes = sorted(map(len, contents.values())) or [0]
    max_size = max(sizes[(len(sizes) - 1) // 2], PART_BYTES)
    return LanguageModel(
        {language: content[:max_size] for language, content in contents.items()}
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add the fields of `LanguageModel.predict` as columns, replacing existing columns with the same names.

    Duplicate rows get identical results, empty input produces no rows, and no shuffle is required.
    """
    set_default_arrow_batch_size(docs.sparkSession)
    prediction = model.predict("text", min_margin)
    return docs.withColumns(
        {field.name: prediction[field.name] for field in PREDICTION_TYPE}
    )


def drop_rejected(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop the rows whose text the model rejects, preserving all columns."""
    set_default_arrow_batch_size(docs.sparkSession)
    return docs.filter(~model.predict("text", min_margin)["rejected"])


def _normalize_text(text: str) -> bytes:
    """Lowercase and encode the text, removing ASCII digits and punctuation, which all languages share."""
    return text.lower().encode().translate(None, ASCII_NOISE)


def _create_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Create a compressor with minimal frame overhead and the same parameters for every dictionary."""
    params = zstandard.ZstdCompressionParameters.from_level(
        COMPRESSION_LEVEL,
        source_size=PART_BYTES,
        dict_size=SAMPLE_TEXTS * SAMPLE_CHARACTERS,
        min_match=4,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content.rjust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
