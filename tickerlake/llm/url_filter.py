"""Verdicts on web addresses: stated rules first, then a character language
model of accepted against rejected addresses.

Two Markov models of variable order, one of the addresses that the rules
allow and one of those they block, give each character of an address its
likelihood after the characters before it: the last three, or the whole
beginning of its word where that was seen often enough.  The beginnings are
counted as rows, so the models learn longer words from more data.  The mean log
ratio, so that long addresses count no more than short ones, is compared with a
threshold fitted on addresses that the models have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.batches import keep

# Symbols: start of an address, a to z, any digit, signs, anything else.
SIGNS = "/.-_?=&%~+:@"
SYMBOLS = 1 + 26 + 1 + len(SIGNS) + 1
# Characters that a likelihood looks back on anywhere; their table of counts has
# SYMBOLS ** (ORDER + 1) cells for each model, whatever the input's size.
ORDER = 3
# Words with the sign after them, whose beginnings are longer contexts.
WORD = rf"[a-z0-9]{{{ORDER + 1},}}[/._?=&%~+:@-]?"
# Characters of a word's beginning at most; after them ORDER characters count.
LONGEST = 40
# How often a beginning must have been seen to be a context.
SUPPORT = 10
# Words that make up more than one in so many of all are hot: fewer than that many.
HOT_SHARE = 1000
# Log ratios of words are added up as whole numbers of this size, in any order.
UNIT = 1e-6
SCORE_STEP = 0.01
# Of the addresses that rules decide, one in so many fits the threshold.
HELD_OUT = 5

_CODE = np.full(256, SYMBOLS - 1, np.int64)
_CODE[97:123] = np.arange(1, 27)
_CODE[65:91] = np.arange(1, 27)
_CODE[48:58] = 27
_CODE[[ord(c) for c in SIGNS]] = 28 + np.arange(len(SIGNS))


def host_and_path(url: str) -> tuple[Column, Column]:
    """The host, A-Z in lower case, and the path; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    host = F.translate(F.regexp_extract(rest, r"^([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that fits columns ``host`` and
    ``path``: the same host or a subdomain, and a path that starts alike."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        host, slash, path = rule.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        found = F.when(fits, rule).otherwise(found)
    return found


def _cells(urls: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each character of all addresses the cell of it and the ORDER
    characters before it; for each cell the row of its address."""
    size = np.array([len(u) for u in urls], np.int64)
    row = np.repeat(np.arange(len(urls)), size)
    padded = np.frombuffer(b"".join(b"\0" * ORDER + u for u in urls), np.uint8)
    code = np.where(padded == 0, 0, _CODE[padded])
    at = np.arange(size.sum()) + ORDER * (row + 1)
    cell = np.zeros(len(at), np.int64)
    for back in range(ORDER, -1, -1):
        cell = cell * SYMBOLS + code[at - back]
    return cell, row


def likelihoods(counts: np.ndarray) -> np.ndarray:
    """The smoothed likelihood for each cell.

    A context's counts are mixed with those of the next shorter context,
    which weigh as much as the number of different characters seen after it.
    """
    p = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(ORDER + 1):
        seen = counts.reshape(-1, *[SYMBOLS] * (order + 1)).sum(0).reshape(-1, SYMBOLS)
        kinds = np.maximum((seen > 0).sum(1, keepdims=True), 1)
        shorter = np.tile(p.reshape(-1, SYMBOLS), (len(seen) // (p.size // SYMBOLS), 1))
        p = (seen + kinds * shorter) / (seen.sum(1, keepdims=True) + kinds)
    return p.ravel()


def _beginnings(words: DataFrame, *columns: str) -> DataFrame:
    """Each beginning of the words with a context longer than ORDER, and that
    context."""
    ends = F.sequence(F.lit(ORDER + 2), F.least(F.length("word"), F.lit(LONGEST)))
    longer = words.where(F.length("word") >= ORDER + 2).select("word", *columns, F.explode(ends).alias("end"))
    return longer.select("word", *columns, F.expr("left(word, end)").alias("beginning"), F.expr("left(word, end - 1)").alias("context"))


def word_ratios(words: DataFrame, learned: DataFrame, models: Broadcast) -> DataFrame:
    """For each different ``word``: ``more``, what its longer contexts add to
    the log ratio of its characters, in UNITs.

    ``learned`` has words and whether their address is ``good``; ``models``
    holds the likelihoods of both kinds after ORDER characters.
    """
    sides = F.sum(F.col("good").cast("long")).alias("allowed"), F.sum((~F.col("good")).cast("long")).alias("blocked")
    seen = _beginnings(learned.groupBy("word").agg(*sides), "allowed", "blocked")
    seen = keep(seen.groupBy("beginning", "context").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")))
    kinds = [F.count_if(F.col(side) > 0).alias(f"{side}_kinds") for side in ("allowed", "blocked")]
    contexts = seen.groupBy("context").agg(F.sum("allowed").alias("all_allowed"), F.sum("blocked").alias("all_blocked"), *kinds).where(F.col("all_allowed") + F.col("all_blocked") >= SUPPORT)
    found = _beginnings(words).join(contexts, "context").join(seen.drop("context"), "beginning", "left").na.fill(0)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # The last cell of each beginning's last characters.
            cell = _cells([b[-ORDER - 1 :].encode() for b in batch["beginning"].to_pylist()])[0][ORDER :: ORDER + 1]
            ratio = np.zeros(len(cell))
            for model, side, sign in zip(models.value, ("allowed", "blocked"), (1, -1)):
                times, total, kinds = (batch[c].to_numpy() for c in (side, f"all_{side}", f"{side}_kinds"))
                kinds, shorter = np.maximum(kinds, 1), model[cell].astype(float)
                ratio += sign * np.log((times + kinds * shorter) / (total + kinds) / shorter)
            yield pa.RecordBatch.from_arrays([batch["word"], pa.array(np.rint(ratio / UNIT).astype(np.int64))], names=["word", "more"])

    return found.mapInArrow(compare, "word string, more long").groupBy("word").agg(F.sum("more").alias("more"))


def _with_words(parts: DataFrame, models: Broadcast) -> DataFrame:
    """``parts`` with ``more``, the sum of ``word_ratios`` over each address."""
    spelled = F.lower(F.col("address").cast("string"))
    each = lambda rows, *columns: rows.select(*columns, F.explode(F.regexp_extract_all(spelled, F.lit(WORD), F.lit(0))).alias("word"))
    words = keep(each(parts.select("address").distinct(), "address"))
    uses = keep(words.groupBy("word").agg(F.count("*").alias("uses")))
    learned = each(parts.where("part > 0"), (F.col("ruled") == "allow").alias("good"))
    ratios = keep(uses.join(word_ratios(uses.select("word"), learned, models), "word", "left").na.fill(0))
    # Hot words would meet in one task, so their few ratios go to all tasks.
    often = F.col("uses") * HOT_SHARE > (uses.agg(F.sum("uses")).first()[0] or 0)
    hot = F.broadcast(ratios.where(often).select("word", "more"))
    others = words.join(hot.select("word"), "word", "left_anti").join(ratios.where(~often & (F.col("more") != 0)).select("word", "more"), "word")
    sums = words.join(hot, "word").select("address", "more").unionAll(others.select("address", "more")).groupBy("address").agg(F.sum("more").alias("more"))
    return parts.join(sums, "address", "left").na.fill(0, ["more"])


def url_verdicts(pages: DataFrame, rules: dict[str, str], page_id: str = "page_id", url: str = "url") -> DataFrame:
    """For each row: ``page_id``, ``host``, ``path``, ``rule`` (NULL if none
    fits), ``verdict`` and ``score``, the mean log ratio (above the
    threshold: more like allowed addresses).

    An address without a host and path has score 0.  Where the rules decide no address, both models are alike and the rest is
    allowed.  Repeated rows count and are judged each.
    """
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])
    host, path = host_and_path(url)
    parts = pages.select(F.col(page_id), F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    parts = keep(parts.withColumn("rule", matching_rule(rules)).withColumn("ruled", F.element_at(verdicts, F.col("rule"))).withColumn("address", F.concat("host", "path").cast("binary")))
    parts = parts.withColumn("part", F.when(F.col("ruled").isNotNull(), F.pmod(F.xxhash64("address"), F.lit(HELD_OUT))))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, SYMBOLS ** (ORDER + 1)), np.int64)
        for batch in batches:
            cell, row = _cells(batch.column(0).to_pylist())
            allowed = np.array(batch.column(1).to_pylist(), bool)[row] if len(row) else np.zeros(0, bool)
            seen[0] += np.bincount(cell[allowed], minlength=seen.shape[1])
            seen[1] += np.bincount(cell[~allowed], minlength=seen.shape[1])
        used = np.flatnonzero(seen.any(0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[0, used]), pa.array(seen[1, used])], names=["cell", "allowed", "blocked"])

    counts = parts.where("part > 0").select("address", (F.col("ruled") == "allow").alias("good")).mapInArrow(count, "cell long, allowed long, blocked long")
    total = np.zeros((2, SYMBOLS ** (ORDER + 1)))
    cells = counts.groupBy("cell").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")).toArrow()
    total[:, cells["cell"].to_numpy()] = cells["allowed"].to_numpy(), cells["blocked"].to_numpy()
    models = pages.sparkSession.sparkContext.broadcast([likelihoods(side).astype(np.float32) for side in total])
    parts = keep(_with_words(parts, models))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        allowed, blocked = models.value
        ratios = np.log(allowed / blocked)
        for batch in batches:
            urls = batch.column(batch.num_columns - 1).to_pylist()
            cell, row = _cells(urls)
            sums = np.bincount(row, ratios[cell], minlength=len(urls)) + batch.column(batch.num_columns - 2).to_numpy() * UNIT
            means = sums / np.maximum([len(u) for u in urls], 1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-2], pa.array(means, pa.float64())], names=[*batch.schema.names[:-2], "score"])

    def scored(rows: DataFrame, *columns: str) -> DataFrame:
        data = rows.select(*columns, "more", "address")
        return data.mapInArrow(score, data.drop("more", "address").withColumn("score", F.lit(0.0)).schema)

    steps = scored(parts.where("part = 0"), "ruled").groupBy(F.round(F.col("score") / SCORE_STEP).cast("long").alias("step")).agg(
        F.sum((F.col("ruled") == "allow").cast("long")).alias("allowed"), F.sum((F.col("ruled") != "allow").cast("long")).alias("blocked")
    )
    threshold = best_threshold(steps.collect())
    other = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return scored(parts, page_id, "host", "path", "rule", "ruled").select(page_id, "host", "path", "rule", F.coalesce("ruled", other).alias("verdict"), "score")


def best_threshold(steps: list[tuple[int, int, int]]) -> float:
    """The score that best separates held-out addresses, both kinds weighing
    the same.  ``steps`` are counts of allowed and blocked addresses by
    rounded score; the threshold lies midway between two of them."""
    steps = sorted(tuple(s) for s in steps)
    allowed, blocked = sum(s[1] for s in steps), sum(s[2] for s in steps)
    if not allowed or not blocked:
        return 0.0
    best, threshold, good, bad = 1.0, steps[0][0] - 0.5, allowed, 0
    for (step, here_good, here_bad), following in zip(steps, [*(s[0] for s in steps[1:]), steps[-1][0] + 1]):
        good, bad = good - here_good, bad + here_bad
        if good / allowed + bad / blocked > best:
            best, threshold = good / allowed + bad / blocked, (step + following) / 2
    return threshold * SCORE_STEP
