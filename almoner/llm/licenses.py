"""Detect licence notices with a trained paragraph classifier, and confirm them against templates.

The classifier is a multinomial logistic regression on binary unigram and bigram features. Its
`unknown` class covers ordinary prose and licences absent from the training data. That class's
bias and the softmax temperature are calibrated on held-out paragraphs.
"""

import random
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession

from almoner.llm.batches import (
    Batches,
    sorted_unique,
    map_batches,
    rebatch_by_bytes,
    split_words,
)
from almoner.llm.license_texts import (
    HARD_NEGATIVES,
    LICENSE_FAMILIES,
    GRANT_PHRASES,
    SUBJECTS,
    LicenseFamily,
)
from almoner.llm.sampling import sample_passages

UNKNOWN = "unknown"
BACKGROUND_TEXTS = 2_000
BACKGROUND_CHARACTERS = 1_000
EXAMPLES_PER_FAMILY = 240
# Training also uses fragments of long notices, to mimic hard-wrapped lines.
FRAGMENT_WORDS = 9
HOLDOUT_INTERVAL = 5
REGULARIZATION_STRENGTH = 1e-4
MAX_ITERATIONS = 60
MIN_PROBABILITY = 0.5
MIN_TEMPLATE_MATCH = 0.8
SCAN_BATCH_BYTES = 2 << 20
FINDING_SCHEMA = "struct<paragraph int, family string, probability double, template_match double, confirmed boolean>"

# Maps A-Z to lower case and non-alphanumeric ASCII characters to a space.
CASE_FOLD_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else 32 for code in range(256)
).lower()


class NgramVocabulary:
    """A fixed vocabulary of unigrams and bigrams, used as the classifier's features."""

    def __init__(self, phrases: Sequence[str]):
        self.words = sorted({word for phrase in phrases for word in _tokenize(phrase)})
        word_to_id = {word: index for index, word in enumerate(self.words)}
        bigrams = {bigram for phrase in phrases for bigram in _extract_bigrams(phrase)}
        self.pairs = np.array(
            sorted(word_to_id[a] * len(self.words) + word_to_id[b] for a, b in bigrams)
        )
        self.size = len(self.words) + len(self.pairs)

    def present_in(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of the nonzero feature matrix entries, in row-major order."""
        words, offsets = split_words(_normalize_paragraphs(paragraphs))
        word_ids = (
            pc.index_in(words, value_set=pa.array(self.words, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        positions = np.flatnonzero(word_ids >= 0)
        rows = np.searchsorted(offsets, positions, "right") - 1
        word_ids = word_ids[positions].astype(np.int64)
        adjacent = np.flatnonzero((np.diff(positions) == 1) & (np.diff(rows) == 0))
        bigrams = word_ids[adjacent] * len(self.words) + word_ids[adjacent + 1]
        in_vocab = np.isin(bigrams, self.pairs)
        bigram_indices = (
            rows[adjacent[in_vocab]] * self.size
            + len(self.words)
            + np.searchsorted(self.pairs, bigrams[in_vocab])
        )
        return np.divmod(
            sorted_unique(
                np.concatenate([rows * self.size + word_ids, bigram_indices])
            ),
            self.size,
        )


@dataclass(frozen=True)
class LicenseModel:
    """A licence classifier. `classes[0]` is `unknown`, and `templates` holds each family's bigram sets."""

    classes: Sequence[str]
    ngrams: NgramVocabulary
    weights: np.ndarray
    biases: np.ndarray
    templates: Mapping[str, Sequence[frozenset]]

    def probabilities(self, paragraphs: pa.Array) -> np.ndarray:
        """Return class probabilities, with one row per paragraph and one column per class."""
        return _softmax(self._logits(paragraphs))

    def findings(
        self, paragraphs: pa.Array, min_probability: float
    ) -> Iterator[tuple[int, str, float, float]]:
        """Yield the index, family, probability and template match score of each likely licence paragraph."""
        probabilities = self.probabilities(paragraphs)
        predictions = probabilities.argmax(axis=1)
        for row in np.flatnonzero(
            (predictions > 0) & (probabilities.max(axis=1) >= min_probability)
        ).tolist():
            family = self.classes[predictions[row]]
            match_score = _template_match_score(
                paragraphs[row].as_py(), self.templates[family]
            )
            yield row, family, probabilities[row, predictions[row]], match_score

    def _logits(self, paragraphs: pa.Array) -> np.ndarray:
        rows, features = self.ngrams.present_in(paragraphs)
        row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
        logits = np.tile(self.biases, (len(paragraphs), 1))
        logits[rows[row_starts]] += np.add.reduceat(self.weights[features], row_starts)
        return logits

    def calibrated(self, paragraphs: pa.Array, labels: np.ndarray) -> "LicenseModel":
        """Return a model with the temperature and `unknown` bias that minimize held-out cross-entropy.

        Targets are smoothed as in Platt scaling, so a perfectly classified sample does not cause overconfidence.
        """
        logits = self._logits(paragraphs)
        is_unknown = np.arange(len(self.classes)) == 0
        smoothing = 1 / (np.bincount(labels)[labels, None] + 2)
        targets = np.where(
            np.eye(len(self.classes), dtype=bool)[labels],
            1 - smoothing,
            smoothing / (len(self.classes) - 1),
        )

        def loss(params: tuple[float, float]) -> float:
            scale, bias = params
            return -(
                targets * np.log(_softmax(scale * logits + bias * is_unknown) + 1e-300)
            ).sum()

        scale, bias = min(
            product(np.geomspace(0.5, 3, 12), np.linspace(-3, 3, 13)), key=loss
        )
        biases = scale * self.biases + bias * is_unknown
        return LicenseModel(
            self.classes, self.ngrams, scale * self.weights, biases, self.templates
        )


def fit_licenses(
    docs: DataFrame,
    families: Mapping[str, LicenseFamily] = LICENSE_FAMILIES,
    background_texts: int = BACKGROUND_TEXTS,
) -> LicenseModel:
    """Train a classifier on the families' names and notices, and passages from at most `background_texts` documents.

    The passages serve as context around the notices and as `unknown` examples, unless they contain
    a notice themselves. If the corpus has no text, only the built-in negative examples are used.
    """
    templates = {
        name: [_extract_bigrams(phrase) for phrase in (*family.names, *family.notices)]
        for name, family in families.items()
    }
    corpus = docs.selectExpr(f"'{UNKNOWN}' AS label", "string(text) AS text")
    passages = sample_passages(corpus, background_texts, BACKGROUND_CHARACTERS).get(
        UNKNOWN, []
    )
    all_templates = [
        template
        for family_templates in templates.values()
        for template in family_templates
    ]
    background = [
        passage
        for passage in passages
        if _template_match_score(passage, all_templates) < MIN_TEMPLATE_MATCH
    ]

    labels, phrases, paragraphs = zip(
        *_generate_training_examples(families, background), strict=True
    )
    classes = [UNKNOWN, *families]
    ngrams = NgramVocabulary(phrases)
    labels, paragraphs = np.array([classes.index(label) for label in labels]), pa.array(
        paragraphs
    )
    held_out = np.arange(len(labels)) % HOLDOUT_INTERVAL == 0
    params = _fit_logistic(
        docs.sparkSession, ngrams, paragraphs.filter(~held_out), labels[~held_out]
    )
    return LicenseModel(classes, ngrams, *params, templates).calibrated(
        paragraphs.filter(held_out), labels[held_out]
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    separator: str = "\n",
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return `doc_id`, `n_paragraphs`, `findings` and the sorted confirmed `licenses` per `(doc_id, text)` row.

    Every paragraph is classified; for hard-wrapped text, pass a blank line as `separator`. A
    finding has the zero-based `paragraph` index, its `family` and `probability`, and its
    `template_match`: the largest fraction of any one template's bigrams found in the paragraph. It
    is `confirmed` if that is at least `MIN_TEMPLATE_MATCH`. A tie with `unknown` is not reported.

    A null or empty text counts as one paragraph without findings. Rows are scanned independently,
    even if their ids are null or duplicated. Empty input returns no rows, other columns are
    ignored, and no shuffle is needed.
    """

    def scan_batches(batches: Batches):
        for batch in rebatch_by_bytes(batches, "text", SCAN_BATCH_BYTES):
            paragraphs = pc.split_pattern(
                batch["text"].cast(pa.string()).fill_null(""), separator
            )
            offsets = paragraphs.offsets.to_numpy()
            findings = [[] for _ in range(len(batch))]
            for index, family, probability, match_score in model.findings(
                paragraphs.flatten(), min_probability
            ):
                row = np.searchsorted(offsets, index, "right") - 1
                findings[row].append(
                    (
                        index - offsets[row],
                        family,
                        probability,
                        match_score,
                        match_score >= MIN_TEMPLATE_MATCH,
                    )
                )
            yield batch["doc_id"], np.diff(offsets), findings

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "string(text) AS text")
    scanned = map_batches(
        texts,
        scan_batches,
        f"doc_id long, n_paragraphs long, findings array<{FINDING_SCHEMA}>",
    )
    return scanned.selectExpr(
        "*",
        "sort_array(array_distinct(filter(findings, f -> f.confirmed).family)) AS licenses",
    )


def _generate_training_examples(
    families: Mapping[str, LicenseFamily], background: Sequence[str]
) -> Iterator[tuple[str, str, str]]:
    """Yield `(label, phrase, paragraph)` examples, where the paragraph embeds the phrase in background text."""
    rng = random.Random(0)

    def sample_background(max_words: int) -> str:
        words = rng.choice(background or [""]).split()
        return " ".join(
            words[rng.randint(0, len(words) // 2) :][: rng.randint(0, max_words)]
        )

    def make_example(label: str, phrase: str) -> tuple[str, str, str]:
        max_words = rng.choice((0, 0, 8, 100))
        return (
            label,
            phrase,
            f"{sample_background(max_words)} {phrase} {sample_background(max_words)}",
        )

    def make_grant_sentence(name: str) -> str:
        return f"{rng.choice(SUBJECTS)} {rng.choice(GRANT_PHRASES)} {rng.choice(('the', 'the', 'a', ''))} {name}"

    for _ in range(EXAMPLES_PER_FAMILY):
        for label, family in families.items():
            phrase = rng.choice((*family.names, *family.names, *family.notices))
            if phrase in family.names:
                version = rng.choice(("", *family.versions))
                phrase = make_grant_sentence(
                    f"{phrase} {version and rng.choice(('', 'version'))} {version}"
                )
            elif len(words := phrase.split()) > FRAGMENT_WORDS and rng.random() < 0.6:
                phrase = " ".join(
                    words[rng.randint(0, len(words) - FRAGMENT_WORDS) :][
                        :FRAGMENT_WORDS
                    ]
                )
            # An open licence often follows an "All rights reserved" line.
            rights_reserved = (
                "All rights reserved." if family.names and rng.random() < 0.5 else ""
            )
            copyright_prefix = (
                f"Copyright (c) the authors. {rights_reserved} "
                if rng.random() < 0.3
                else ""
            )
            yield make_example(label, copyright_prefix + phrase)
        yield make_example(UNKNOWN, rng.choice(HARD_NEGATIVES))
        yield make_example(
            UNKNOWN,
            rng.choice(("Copyright (c) the authors.", rng.choice(HARD_NEGATIVES))),
        )
        unknown_license = f"{sample_background(3)} {rng.choice(('License', 'Public License', 'license, version 2'))}"
        yield UNKNOWN, "", make_grant_sentence(unknown_license)
        for max_words in (3, 10, 30, 100, 200) * 2:
            yield UNKNOWN, "", sample_background(max_words)


def _fit_logistic(
    spark: SparkSession,
    ngrams: NgramVocabulary,
    paragraphs: pa.Array,
    labels: np.ndarray,
):
    """Fit a multinomial logistic regression and return its weights (one row per feature) and biases."""
    rows, features = ngrams.present_in(paragraphs)
    features_by_row = np.split(
        features, np.searchsorted(rows, np.arange(1, len(labels)))
    )
    vectors = (
        Vectors.sparse(ngrams.size, indices, np.ones(len(indices)))
        for indices in features_by_row
    )
    examples = spark.createDataFrame(
        list(zip(labels.astype(float).tolist(), vectors)), ["label", "features"]
    )
    estimator = LogisticRegression(
        family="multinomial",
        regParam=REGULARIZATION_STRENGTH,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    model = estimator.fit(examples.coalesce(1))
    return (
        np.ascontiguousarray(model.coefficientMatrix.toArray().T),
        model.interceptVector.toArray(),
    )


def _normalize_paragraphs(paragraphs: pa.Array) -> pa.Array:
    validity, offsets, data = paragraphs.buffers()
    normalized_buffers = [
        validity,
        offsets,
        pa.py_buffer(bytes(data or b"").translate(CASE_FOLD_TABLE)),
    ]
    return pa.Array.from_buffers(
        paragraphs.type, len(paragraphs), normalized_buffers, offset=paragraphs.offset
    )


def _tokenize(text: str) -> list[str]:
    return [word.decode() for word in text.encode().translate(CASE_FOLD_TABLE).split()]


def _extract_bigrams(text: str) -> frozenset[tuple[str, str]]:
    return frozenset(pairwise(_tokenize(text)))


def _template_match_score(paragraph: str, templates: Sequence[frozenset]) -> float:
    bigrams = _extract_bigrams(paragraph)
    return max(
        (len(template & bigrams) / len(template) for template in templates if template),
        default=0.0,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
