"""Allow or block URLs by rules, and by two character models where no rule speaks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST_CONTEXT = 5
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The host between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest rule that fits, or NULL.

    A rule is a host and the beginning of a path, such as ``example.com/de/``.
    It fits its host and all subdomains.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(f"/{rest}")
        found = F.when(fits, rule).otherwise(found)
    return found


@dataclass
class CharacterModel:
    """Counts of each byte after its last 0 to ``LONGEST_CONTEXT`` bytes.

    Per context length: sorted codes of context and byte with their counts,
    and sorted codes of contexts with how many bytes followed, in total and
    different ones.
    """

    levels: list[tuple[np.ndarray, ...]]

    @staticmethod
    def codes(texts: Sequence[str]) -> tuple[list[np.ndarray], np.ndarray]:
        """Code of each byte with its context, per context length, and the text of each byte."""
        raw = [text.encode() for text in texts]
        text = np.repeat(np.arange(len(raw)), [len(r) + 1 for r in raw])
        data = np.frombuffer(b"".join(r + b"\0" for r in raw), np.uint8).astype(np.uint64)
        place = np.arange(len(data)) - np.searchsorted(text, text)
        codes = [data]
        for back in range(1, LONGEST_CONTEXT + 1):
            before = np.zeros_like(data)
            before[back:] = data[:-back]
            codes.append(codes[-1] | (np.where(place >= back, before, 0).astype(np.uint64) << np.uint64(8 * back)))
        return codes, text

    @classmethod
    def fit(cls, texts: Sequence[str]) -> CharacterModel:
        levels = []
        for codes in cls.codes(texts)[0]:
            seen, counts = np.unique(codes, return_counts=True)
            contexts, first, kinds = np.unique(seen >> np.uint64(8), return_index=True, return_counts=True)
            levels.append((seen, counts, contexts, np.add.reduceat(counts, first), kinds))
        return cls(levels)

    def likelihoods(self, texts: Sequence[str]) -> np.ndarray:
        """Mean log2 likelihood of each text's bytes and its end.

        Each context length mixes its own counts with the shorter context's
        estimate, which weighs as much as the different bytes seen so far.
        """
        levels, text = self.codes(texts)
        chance = np.full(len(text), 1 / 256)
        for codes, (seen, counts, contexts, totals, kinds) in zip(levels, self.levels):
            at = np.minimum(np.searchsorted(seen, codes), len(seen) - 1)
            count = np.where(seen[at] == codes, counts[at], 0)
            where = np.minimum(np.searchsorted(contexts, codes >> np.uint64(8)), len(contexts) - 1)
            known = contexts[where] == codes >> np.uint64(8)
            chance = np.where(known, (count + kinds[where] * chance) / (totals[where] + kinds[where]), chance)
        return np.bincount(text, np.log2(chance), len(texts)) / np.bincount(text, minlength=len(texts))


@dataclass
class UrlModel:
    """Models of accepted and rejected addresses, and the least difference to allow one."""

    accepted: CharacterModel
    rejected: CharacterModel
    threshold: float

    def differences(self, texts: Sequence[str]) -> np.ndarray:
        return self.accepted.likelihoods(texts) - self.rejected.likelihoods(texts)

    def score(self, address: Column) -> Column:
        """How many bits per byte likelier the address is among accepted ones."""
        @F.arrow_udf("double")
        def score(addresses: pa.Array) -> pa.Array:
            texts = addresses.fill_null("").to_pylist()
            parts = [self.differences(texts[at:at + 5000]) for at in range(0, len(texts), 5000)]
            return pa.array(np.concatenate(parts) if parts else [], pa.float64())

        return score(address)


def fit_url_model(labelled: DataFrame, address_col: str = "address", allowed_col: str = "allowed",
                  max_urls: int = 20_000) -> UrlModel | None:
    """Learn from addresses with a boolean verdict; None unless both verdicts occur.

    At most ``max_urls`` different addresses of each verdict, drawn by hash,
    are gathered on Spark's driver.  Four fifths train the models.  The rest
    set the threshold that parts both kinds with the fewest errors, in the
    middle of the widest such gap.
    """
    def sample(allowed: bool) -> list[str]:
        rows = labelled.where(F.col(allowed_col) == allowed).select(F.col(address_col).alias("a")).distinct()
        return [row["a"] for row in rows.orderBy(F.xxhash64("a"), "a").limit(max_urls).collect()]

    good, bad = sample(True), sample(False)
    if not good or not bad:
        return None
    learn = lambda texts: [t for i, t in enumerate(texts) if i % 5] or texts
    check = lambda texts: texts[::5]
    model = UrlModel(CharacterModel.fit(learn(good)), CharacterModel.fit(learn(bad)), 0.0)
    of_good, of_bad = np.sort(model.differences(check(good))), np.sort(model.differences(check(bad)))
    found = np.sort(np.concatenate([of_good, of_bad]))
    edges, gaps = (found[1:] + found[:-1]) / 2, np.diff(found)
    errors = np.searchsorted(of_good, edges) / len(of_good) + 1 - np.searchsorted(of_bad, edges) / len(of_bad)
    model.threshold = float(edges[np.lexsort((-gaps, errors))[0]])
    return model


def filter_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str],
                id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """The verdict on every URL: ``id_col``, host, path, rule, difference and verdict.

    The longest fitting rule decides (``allow`` wins where a rule stands in
    both lists).  Other addresses are scored by models learned from those that
    rules decide, and allowed from the model's threshold up.  A NULL URL or
    one without ``://`` has an empty host and path, and is allowed, as are all
    where rules do not show both verdicts.  Repeated rows get equal verdicts.
    """
    rows = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*allow, *block]))
    address = F.concat("host", "path")
    model = fit_url_model(rows.where("rule IS NOT NULL").select(
        address.alias("address"), F.col("rule").isin(*allow).alias("allowed")))
    rows = rows.withColumn("difference", model.score(address) if model else F.lit(0.0))
    passes = (address == "") | (F.col("difference") >= (model.threshold if model else 0.0))
    allowed = F.when(F.col("rule").isNotNull(), F.col("rule").isin(*allow)).otherwise(passes)
    return rows.withColumn("verdict", F.when(allowed, "allow").otherwise("block"))
