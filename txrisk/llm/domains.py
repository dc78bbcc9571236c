"""Domain posteriors from the text: naive Bayes over hashed words, with a fitted temperature. Built-in functions only.

Words are far from independent, so naive Bayes is too sure of itself. A fifth of the examples is held out
to find the temperature at which it predicts them best; then all examples are counted.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    expr,
    flatten,
    from_json,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from txrisk.functions.numbers import total
from txrisk.functions.structs import with_pushdown_barrier, alias_columns
from txrisk.llm.rows import ROW_KEY_COLUMNS, row_key_columns, uniform, sanitize_text
from txrisk.session import as_table, materialize

# Together these bound the table of likelihoods that is broadcast at about 8 MB. More domains take more passes.
DOMAINS_PER_PASS = 64
WORD_BUCKETS = 2**14

POOLED_FRACTION = 0.2
HOLDOUT_FRACTION = 0.2
# From the plain model to one that all but ignores even a long text.
TEMPERATURES = tuple(2 ** (step / 4) for step in range(65))


@dataclass(frozen=True)
class DomainClassifier:
    """The ``domains``, their words in all (``sizes``), and the ``counts`` of words by bucket and domain."""

    domains: tuple[str, ...]
    sizes: tuple[float, ...]
    counts: DataFrame
    temperature: float = 1.0

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        domains: Iterable[str],
        examples_per_domain: int = 1000,
    ) -> DomainClassifier:
        """Fit to ``text`` and ``domain``, from a hash sample of about ``examples_per_domain`` rows each.

        Rows with a null or unlisted domain are ignored. A domain without examples is taken to use the
        pooled words of all others. Copies of a text are sampled, and held out, together.
        """
        domains = tuple(domains)
        if not domains:
            raise ValueError("A mix takes at least one domain")
        domain = col("domain")
        examples = labelled.select(
            "text", index_of(domains, "domain").alias("domain")
        ).where(domain >= 0)
        available = array_literal(_sum_by_domain(examples, lit(1), len(domains)))[
            domain
        ]
        examples = examples.where(uniform(0, "text") * available < examples_per_domain)
        examples = as_table(
            examples.withColumn("held_out", uniform(1, "text") < HOLDOUT_FRACTION)
        )

        words = examples.select(
            "domain", "held_out", explode(_split_words()).alias("word")
        ).where("word != ''")
        counts = materialize(
            words.groupBy(_word_bucket().alias("bucket"), "domain", "held_out").count()
        )
        trial = cls._counted(domains, counts.where("NOT held_out"))
        return replace(
            cls._counted(domains, counts),
            temperature=trial._best_temperature(examples.where("held_out")),
        )

    def memberships(
        self,
        docs: DataFrame,
        declared: str | None = None,
        trust: float = 0.9,
        **carried: Column,
    ) -> DataFrame:
        """Per identity: its number of ``rows``, the ``n_tokens`` of each, and the ``posterior`` by domain.

        Every word of a text counts, and an empty text keeps the prior, which is uniform. If the column
        ``declared`` names one of the domains, that domain first gets ``trust``, below 1, of the prior.
        Each ``carried`` column is passed on, as its greatest value where repeated rows differ.
        """
        claimed = index_of(self.domains, declared) if declared else lit(-1)
        evidence = self._evidence(docs, carried | {"claimed": claimed})
        head_start = log(lit(1 + len(self.domains) * trust / (1 - trust)))
        logits = transform(
            "fits",
            lambda fit, number: fit / self.temperature
            + when(col("claimed") == number, head_start).otherwise(0),
        )
        posterior = transform(
            "logits", lambda logit: exp(logit - col("log_total")).cast("float")
        )
        columns = [*ROW_KEY_COLUMNS, "rows", "n_tokens", *carried]
        return _with_logsumexp(evidence, logits).select(
            *columns, posterior.alias("posterior")
        )

    @classmethod
    def _counted(cls, domains: tuple[str, ...], counts: DataFrame) -> DomainClassifier:
        return cls(
            domains, tuple(_sum_by_domain(counts, col("count"), len(domains))), counts
        )

    def _best_temperature(self, examples: DataFrame) -> float:
        """The lowest of the temperatures that give ``examples`` the least log loss."""
        evidence = self._evidence(
            examples.withColumn("doc_id", col("domain")), {"domain": col("domain")}
        )
        trials = evidence.withColumn(
            "temperature", explode(array_literal(TEMPERATURES))
        )
        trials = _with_logsumexp(
            trials, transform("fits", lambda fit: fit / col("temperature"))
        )
        loss = F.round(avg(col("log_total") - col("logits")[col("domain")]), 9)
        losses = trials.groupBy("temperature").agg(loss).collect()
        return min(
            ((loss, temperature) for temperature, loss in losses), default=(0, 1.0)
        )[1]

    def _evidence(self, docs: DataFrame, carried: dict[str, Column]) -> DataFrame:
        """Per identity: its counts, and as ``fits`` the log likelihood of its text in every domain."""
        words = docs.select(
            *row_key_columns(), *alias_columns(**carried), _split_words().alias("words")
        )
        words = words.select(
            *ROW_KEY_COLUMNS, *carried, posexplode("words").alias("position", "word")
        ).select(
            *ROW_KEY_COLUMNS,
            *carried,
            when(col("word") != "", _word_bucket()).alias("bucket"),
            (col("word") != "").cast("long").alias("words"),
            (col("position") == 0).cast("long").alias("rows"),
        )
        tallies = alias_columns(
            rows=F.sum("rows"),
            words=F.sum("words"),
            **{name: F.max(name) for name in carried},
        )

        def scored(counted: DataFrame, numbers: range) -> DataFrame:
            fits = array(
                *[
                    total(col("words") * col(f"in_{number}")) / F.sum("rows")
                    for number in numbers
                ]
            )
            matched = counted.join(
                broadcast(self._likelihoods(numbers)), "bucket", "left"
            )
            return matched.groupBy(*ROW_KEY_COLUMNS).agg(*tallies, fits.alias("fits"))

        numbers = range(len(self.domains))
        if len(numbers) <= DOMAINS_PER_PASS:
            evidence = scored(words, numbers)
        else:
            # The texts are split once. The passes run in turn, so one broadcast is in use at a time.
            counted = as_table(words.groupBy(*ROW_KEY_COLUMNS, "bucket").agg(*tallies))
            passes = [
                as_table(
                    scored(
                        counted, numbers[first : first + DOMAINS_PER_PASS]
                    ).withColumn("first", lit(first))
                )
                for first in numbers[::DOMAINS_PER_PASS]
            ]
            fits = flatten(
                sort_array(collect_list(struct("first", "fits")))["fits"]
            ).alias("fits")
            evidence = (
                reduce(DataFrame.union, passes)
                .groupBy(*ROW_KEY_COLUMNS, "rows", "words", *carried)
                .agg(fits)
            )
        return evidence.withColumn("n_tokens", expr("words DIV rows"))

    def _likelihoods(self, numbers: range) -> DataFrame:
        """Each bucket's log likelihood in these domains, smoothed with the pooled words of all domains."""
        pooled = total("count") / max(sum(self.sizes), 1)
        smoothed = []
        for number in numbers:
            size = self.sizes[number]
            own = (
                total(when(col("domain") == number, col("count"))) / size
                if size
                else pooled
            )
            smoothed.append(
                log(POOLED_FRACTION * pooled + (1 - POOLED_FRACTION) * own).alias(
                    f"in_{number}"
                )
            )
        return self.counts.groupBy("bucket").agg(*smoothed)


def array_literal(values: Iterable, kind: str = "double") -> Column:
    """An array that is a single node of the plan, however long it is."""
    return from_json(lit(json.dumps(list(values))), f"array<{kind}>")


def index_of(names: Sequence[str], column: str) -> Column:
    """The index of the name that ``column`` holds, or -1."""
    position = array_position(
        array_literal(names, "string"), col(column).cast("string")
    )
    return coalesce(position, lit(0)).cast("int") - 1


def _with_logsumexp(rows: DataFrame, logits: Column) -> DataFrame:
    """Add the ``logits`` and, as ``log_total``, the logarithm of the sum of their exponentials."""
    odds = aggregate(
        "logits", lit(0.0), lambda so_far, logit: so_far + exp(logit - col("peak"))
    )
    rows = rows.withColumn("logits", with_pushdown_barrier(logits)).withColumn(
        "peak", with_pushdown_barrier(array_max("logits"))
    )
    return rows.withColumn("log_total", with_pushdown_barrier(col("peak") + log(odds)))


def _sum_by_domain(rows: DataFrame, amount: Column, domains: int) -> list[float]:
    totals = dict(rows.groupBy("domain").agg(total(amount)).collect())
    return [totals.get(number, 0) for number in range(domains)]


def _split_words() -> Column:
    return split(lower(sanitize_text()), r"[\x20\x09-\x0D]+")


def _word_bucket() -> Column:
    return pmod(xxhash64("word"), lit(WORD_BUCKETS))
