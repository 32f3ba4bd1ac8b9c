"""Language of texts and web pages by Bayesian fusion of several kinds of evidence."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyrank.llm.words import LOWER, Texts, find_words, mix, text_slices
from tallyrank.session import cut_lineage

SLOT_BITS = 16
SLOTS = 1 << SLOT_BITS
SMOOTHING = 0.5
MOST_LANGUAGES = 200
MARKUP_TRUST = 0.9
SUFFIX_TRUST = 0.7
HOST_WEIGHT = 20.0
SITE_WEIGHT = 50.0
STRANGENESS = 0.75
COUNTED_BYTES = 1 << 18


def word_slots(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The text of each word, and its hash in 16 bits."""
    words = find_words(texts)
    return words.text, (mix(words.hash) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def letter_slots(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The text of each pair of adjacent bytes, and the pair itself."""
    data = LOWER[texts.data].astype(np.uint16)
    text = np.repeat(np.arange(len(texts.edges) - 1, dtype=np.int32), np.diff(texts.edges))
    inside = text[1:] == text[:-1]
    return text[1:][inside], (data[:-1] << 8 | data[1:])[inside]


def word_counts(labelled: DataFrame, slots_of: Callable[[Texts], tuple[np.ndarray, np.ndarray]] = word_slots) -> DataFrame:
    """``(lang, slot, n)``: words of each language's texts, hashed to 65,536 slots, or what else ``slots_of`` finds.

    ``labelled`` has ``text`` and ``lang``; each task adds up its own counts first,
    so the result of a task is bounded whatever it reads. Null languages are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = pd.Categorical(batch.column(1).to_pylist())
            for texts in text_slices(batch.column(0), COUNTED_BYTES):
                text, slots = slots_of(texts)
                codes = np.asarray(langs.codes, np.int64)[texts.first + text]
                for code in np.unique(codes[codes >= 0]).tolist():
                    counts = np.bincount(slots[codes == code], minlength=SLOTS)
                    totals[langs.categories[code]] = totals.get(langs.categories[code], 0) + counts
        for lang, counts in totals.items():
            slots = np.flatnonzero(counts)
            yield pa.record_batch([pa.array([lang] * len(slots), pa.string()), pa.array(slots), pa.array(counts[slots])], ["lang", "slot", "n"])

    found = labelled.where("lang is not null").select("text", "lang").mapInArrow(run, "lang string, slot long, n long")
    return found.groupBy("lang", "slot").agg(F.sum("n").alias("n"))


class TextModel:
    """Log-likelihood of a word slot in each language, from smoothed counts."""

    def __init__(self, counts: pd.DataFrame):
        self.languages = sorted(counts["lang"].unique())
        if len(self.languages) > MOST_LANGUAGES:
            raise ValueError(f"{len(self.languages)} languages; at most {MOST_LANGUAGES} fit the broadcast model")
        table = np.full((SLOTS, max(1, len(self.languages))), SMOOTHING)
        table[counts["slot"].to_numpy(np.int64), np.searchsorted(self.languages, counts["lang"])] += counts["n"].to_numpy(float)
        self.log = np.log(table / table.sum(axis=0)).astype(np.float32)


def fit_text_model(labelled: DataFrame) -> TextModel:
    """The model of all labelled texts; its table has at most 65,536 rows a language."""
    return TextModel(word_counts(labelled).toPandas())


class LetterModel(TextModel):
    """Log-likelihood of letter pairs, with its mean and spread over each language's own texts."""

    def __init__(self, counts: pd.DataFrame):
        super().__init__(counts)
        own, n = np.searchsorted(self.languages, counts["lang"]), counts["n"].to_numpy(float)
        log = self.log[counts["slot"].to_numpy(np.int64), own].astype(float)
        mean = lambda x: np.bincount(own, n * x, len(self.languages)) / np.bincount(own, n, len(self.languages))
        self.mean = mean(log)
        self.spread = np.sqrt(np.maximum(0, mean(log**2) - self.mean**2))

    def strange(self, slots: np.ndarray) -> bool:
        """Whether a text's pairs are far less likely in every language than that language's own."""
        lacking = self.mean - self.log[slots].mean(axis=0, dtype=float)
        return bool((lacking > STRANGENESS + 4 * self.spread / np.sqrt(len(slots))).all())


def in_unknown_language(text: Column, shared: Broadcast) -> Column:
    """True for texts whose letters follow each other as in none of a ``LetterModel``'s languages; null under two bytes.

    New words are no sign of a new language, as any text may have them; their spelling is.
    """

    @F.pandas_udf("boolean")
    def judge(column: pd.Series) -> pd.Series:
        model, out = shared.value, []
        for texts in text_slices(pa.array(column, pa.string(), from_pandas=True)):
            own, slots = letter_slots(texts)
            edges = np.searchsorted(own, np.arange(len(texts.edges)))
            out += [model.strange(slots[low:high]) if high > low and model.languages else None for low, high in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)]
        return pd.Series(out, dtype=object)

    return judge(text)


def text_evidence(rows: DataFrame, model: TextModel) -> DataFrame:
    """``rows`` with ``text_log``: the mean log-likelihood of the text's words by language,
    times the square root of their number; null without words.

    Words of a text depend on each other, so their full sum would claim far more
    certainty than a text gives and drown all other evidence.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<double>")
    def score(column: pd.Series) -> pd.Series:
        log, out = shared.value.log, []
        for texts in text_slices(pa.array(column, pa.string(), from_pandas=True)):
            text, slots = word_slots(texts)
            edges = np.searchsorted(text, np.arange(len(texts.edges)))
            for low, high in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                out.append(log[slots[low:high]].sum(axis=0, dtype=float) / np.sqrt(high - low) if high > low else None)
        return pd.Series(out, dtype=object)

    return rows.withColumn("text_log", score("text"))


def smoothed_priors(rows: DataFrame, languages: list[str]) -> DataFrame:
    """``(host, prior)``: share of each language on a host, smoothed by its site and by all rows.

    ``rows`` has ``host``, ``site`` (the registered domain or a like parent) and
    ``guess``, the index of each row's likeliest language by its own evidence. A host
    with few rows leans on its site, a small site on the whole table. Counts are
    partial aggregates, so a host with a third of all rows is no burden.
    """
    n = len(languages)
    tally = [F.sum((F.col("guess") == i).cast("double")).alias(f"n{i}") for i in range(n)]
    hosts = cut_lineage(rows.groupBy("site", "host").agg(*tally))
    sites = hosts.groupBy("site").agg(*(F.sum(f"n{i}").alias(f"s{i}") for i in range(n)))
    overall = [x or 0.0 for x in hosts.agg(*(F.sum(f"n{i}") for i in range(n))).first()]
    share = [(x + 1.0) / (sum(overall) + n) for x in overall]

    def smooth(own: str, parent: list[Column], weight: float) -> list[Column]:
        total = sum((F.col(f"{own}{i}") for i in range(n)), F.lit(0.0))
        return [(F.col(f"{own}{i}") + weight * parent[i]) / (total + weight) for i in range(n)]

    by_site = smooth("s", [F.lit(x) for x in share], SITE_WEIGHT)
    return hosts.join(sites, "site").select(
        "site", "host", F.array(*smooth("n", by_site, HOST_WEIGHT)).alias("prior")
    )


def _declared(value: Column, languages: list[str], trust: float) -> list[Column]:
    """Log-likelihood of a declared language under each true one; 0 if none or unknown."""
    other = (1 - trust) / max(1, len(languages) - 1)
    known = F.coalesce(value.isin(languages), F.lit(False))
    return [F.when(known, F.log(F.when(value == lang, F.lit(trust)).otherwise(max(other, 1e-6)))).otherwise(0.0) for lang in languages]


def identify(rows: DataFrame, model: TextModel) -> DataFrame:
    """``rows`` without ``text``, with ``language`` and its posterior ``probability`` (both null without evidence).

    ``rows`` has ``text``, ``markup`` (a language the source declares), ``suffix`` (the
    language its address suggests), ``host`` and ``site``; each may be null. The
    text's likelihood is combined with both declarations by their usual
    reliability, and with the prior of the host. Priors are counted over the
    rows themselves from what the other evidence says. A row without text and
    declarations keeps null: a prior alone says nothing about it. Columns named
    ``language`` and ``probability`` are replaced.
    """
    languages = model.languages
    if not languages:
        return rows.withColumn("language", F.lit(None).cast("string")).withColumn("probability", F.lit(None).cast("double"))
    markup, suffix = F.lower(F.substring("markup", 1, 2)), F.lower("suffix")
    told = [a + b for a, b in zip(_declared(markup, languages, MARKUP_TRUST), _declared(suffix, languages, SUFFIX_TRUST), strict=True)]
    scored = text_evidence(rows, model).withColumn(
        "own_log", F.when(
            F.col("text_log").isNotNull() | markup.isin(languages) | suffix.isin(languages),
            F.array(*(F.coalesce(F.col("text_log")[i], F.lit(0.0)) + told[i] for i in range(len(languages)))),
        )
    ).drop("text_log", "text")
    scored = scored.withColumn("host", F.coalesce("host", F.lit(""))).withColumn("site", F.coalesce("site", F.lit("")))
    scored = cut_lineage(scored.withColumn("guess", F.array_position("own_log", F.array_max("own_log")) - 1))
    joined = scored.join(smoothed_priors(scored, languages), ["site", "host"])
    fused = F.zip_with("own_log", "prior", lambda own, prior: own + F.log(prior))
    weights = F.col("weights")
    best = F.array_position(weights, F.array_max(weights)).cast("int")
    total = F.aggregate(weights, F.lit(0.0), lambda a, b: a + b)
    return (
        joined.withColumn("fused", fused)
        .withColumn("weights", F.transform("fused", lambda x: F.exp(x - F.array_max("fused"))))
        .withColumn("language", F.when(best.isNotNull(), F.element_at(F.array(*map(F.lit, languages)), best)))
        .withColumn("probability", F.array_max(weights) / total)
        .drop("own_log", "guess", "prior", "fused", "weights")
    )


def page_evidence(pages: DataFrame) -> DataFrame:
    """``(page_id, text, markup, suffix, host, site)`` of raw web pages.

    ``markup`` is what the ``html`` tag declares. ``suffix`` is the country code that ends
    the host's name or else a two-letter first folder of the path. ``site`` is the
    host's last two labels.
    """
    plain = F.regexp_replace("html", r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>|<[^>]*>|&\w+;", " ")
    host = F.lower(F.regexp_extract("url", r"^\w+://([^/:?#]+)", 1))
    code, folder = F.regexp_extract(host, r"\.([a-z]{2})$", 1), F.regexp_extract("url", r"^\w+://[^/]+/([A-Za-z]{2})(?:/|$)", 1)
    return pages.select(
        "page_id",
        plain.alias("text"),
        F.nullif(F.regexp_extract("html", r"(?i)<html\b[^>]*\blang\s*=\s*[\"']?([a-z]+)", 1), F.lit("")).alias("markup"),
        F.coalesce(F.nullif(code, F.lit("")), F.nullif(folder, F.lit(""))).alias("suffix"),
        host.alias("host"),
        F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("site"),
    )


def document_languages(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``(doc_id, language, probability, rejected)`` of documents, of which some declare their ``lang``.

    The text model is fitted on the declarations of all documents, and ``source`` takes
    the place of a host. A document is rejected if nothing tells its language, if
    no language reaches the probability ``least``, or if it declares none and is spelled like
    none of those declared elsewhere; it then has no ``language``.
    """
    letters = docs.sparkSession.sparkContext.broadcast(LetterModel(word_counts(docs.select("text", "lang"), letter_slots).toPandas()))
    undeclared = F.when(F.col("lang").isNull(), F.col("text"))
    rows = docs.select(
        F.col("doc_id").cast("long"), "text", F.col("lang").alias("markup"), F.lit(None).cast("string").alias("suffix"),
        F.col("source").cast("string").alias("host"), F.lit("").alias("site"), in_unknown_language(undeclared, letters).alias("unknown"),
    )
    found = identify(rows, fit_text_model(docs.select("text", "lang")))
    told = ~F.coalesce("unknown", F.lit(False))
    found = found.withColumn("language", F.when(told, F.col("language"))).withColumn("probability", F.when(told, F.col("probability")))
    return found.select("doc_id", "language", "probability", (F.coalesce("probability", F.lit(0.0)) < least).alias("rejected"))
