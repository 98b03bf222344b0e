"""Product recommendations from what customers bought together.

Two products are alike if the same customers bought both: their similarity is
the number of common customers over the root of the product of their buyers.
A customer's score for a product is the sum of its similarities to everything
the customer bought.

Both steps multiply matrices. Products are cut into blocks and customers into
parts, and a task adds up the scores of one part for one block, so only a few
products per customer and block are shuffled, not every pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.operators.common import materialize

#: Scores that differ by less are equal.
TIE = 1e-9
#: Pairs of products whose similarities a task holds.
TASK_PAIRS = 1 << 24
#: Purchases that a task goes through.
TASK_PURCHASES = 1 << 24
#: Blocks of products at least, so that several tasks share the work.
BLOCKS = 4


def product_purchases(lines: DataFrame) -> DataFrame:
    """Distinct ``customer_id`` and ``stock_code`` of sold products; other codes, such as postage, are no products."""
    sold = (F.col("quantity") > 0) & F.col("customer_id").isNotNull() & F.col("stock_code").rlike("^[0-9]{5}")
    return lines.where(sold).select("customer_id", "stock_code").distinct()


def common_buyers(dealt: DataFrame, products: int, width: int, parts: int) -> DataFrame:
    """How many customers bought each ``item`` and each product of a ``block``; the last of ``numbers`` counts all buyers of the item.

    ``dealt`` has the ``items`` of each customer up to the end of each ``block``, in the partition ``place``.
    Products of two blocks are counted together in the later one, which gives their numbers to both.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, block = None, 0
        for batch in batches:
            for own, items in zip(batch.column("block").to_pylist(), batch.column("items"), strict=True):
                if counts is None:
                    counts, block = np.zeros((products, width + 1), np.int32), own
                items = items.values.to_numpy()
                here = items[np.searchsorted(items, block * width) :]
                counts[np.ix_(items, np.append(here - block * width, width))] += 1
        if counts is None:
            return
        bought = np.flatnonzero(counts[:, width])
        for to in range(block + 1):
            items = bought if to == block else bought[bought >= block * width]
            for at in range(0, len(items), 256):
                some = items[at : at + 256]
                numbers = counts[some]
                if to < block:
                    numbers[:, :width] = counts[to * width : (to + 1) * width, some - block * width].T
                ends = np.arange(len(some) + 1, dtype=np.int32) * (width + 1)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(numbers.ravel()))
                columns = [pa.array(np.full(len(some), to, np.int32)), pa.array(some.astype(np.int32)), lists]
                yield pa.RecordBatch.from_arrays(columns, ["block", "item", "numbers"])

    found = dealt.select("block", "items").mapInArrow(count, "block int, item int, numbers array<int>")
    if parts == 1:
        return found
    total = F.reduce("all", F.array_repeat(F.lit(0), width + 1), lambda x, y: F.zip_with(x, y, lambda a, b: a + b))
    return found.groupBy("block", "item").agg(F.collect_list("numbers").alias("all")).select("block", "item", total.alias("numbers"))


def best_of_block(scores: np.ndarray, top: int, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The places in ``scores`` that can be among the ``top`` of all blocks, with the highest and lowest score tied with each.

    Scores of other blocks can tie two of these that are less than ``reach`` apart.
    """
    order = np.argsort(-scores, kind="stable")[: np.count_nonzero(scores > 0)]
    gaps = scores[order[:-1]] - scores[order[1:]]
    wide = np.flatnonzero(gaps[top - 1 :] >= reach)
    if len(wide):
        order = order[: top + wide[0]]
    first = np.flatnonzero(np.append(True, gaps[: len(order) - 1] >= TIE)) if len(order) else np.zeros(0, int)
    sizes = np.diff(np.append(first, len(order)))
    level = np.repeat(np.arange(len(first)), sizes)
    high, low = scores[order[first]], scores[order[first + sizes - 1]]
    order = order[np.lexsort((order, level))]
    kept = np.arange(len(order)) - first[level] < top
    return order[kept], high[level[kept]], low[level[kept]]


def block_scores(rows: DataFrame, products: int, width: int, top: int) -> DataFrame:
    """The best new products of each customer within each block, with their ``score`` and the scores tied with it.

    A partition holds the ``numbers`` of ``common_buyers`` for one block, and then the items of customers.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alike, buyers, ready = None, np.ones(products), False
        for batch in batches:
            found = []
            columns = (batch.column(name).to_pylist() for name in ("block", "item", "customer_id"))
            for block, item, customer, numbers in zip(*columns, batch.column("numbers"), strict=True):
                numbers = numbers.values.to_numpy()
                if alike is None:
                    alike = np.zeros((products, width))
                if item is not None:
                    alike[item], buyers[item] = numbers[:-1], numbers[-1]
                    continue
                start = block * width
                if not ready:
                    alike /= np.sqrt(buyers)[:, None]
                    alike[:, : products - start] /= np.sqrt(buyers[start : start + width])
                    ready = True
                # Many rows are added up in place, few are copied first.
                many = 8 * len(numbers) > products
                scores = np.bincount(numbers, minlength=products) @ alike if many else alike[numbers].sum(axis=0)
                scores[numbers[(numbers >= start) & (numbers < start + width)] - start] = 0
                place, high, low = best_of_block(scores, top, TIE * products)
                found.append((np.full(len(place), customer), place + start, scores[place], high, low))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], names)

    names = ["customer_id", "other", "score", "high", "low"]
    return rows.mapInArrow(score, "customer_id long, other long, score double, high double, low double")


def recommended_products(purchases: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products that fit each customer best and that they have not bought: ``customer_id``, ``rank``, ``stock_code``, ``score``.

    ``purchases`` has one row per ``customer_id`` and ``stock_code``. Equal
    scores are ordered by stock code. A customer gets fewer rows, or none, if
    fewer products share a buyer with theirs.
    """
    # Numbered in the order of their codes, so that numbers can settle ties.
    number = F.row_number().over(Window.orderBy("stock_code")) - 1
    products = materialize(purchases.select("stock_code").distinct().withColumn("item", number))
    # Codes are gathered before they are numbered, so that purchases are shuffled once, as one set per customer and task.
    codes = purchases.groupBy("customer_id").agg(F.collect_set("stock_code").alias("codes"))
    items = codes.select("customer_id", F.explode("codes").alias("stock_code")).join(products, "stock_code")
    baskets = materialize(items.groupBy("customer_id").agg(F.sort_array(F.collect_list("item")).alias("items")))

    count = max(1, products.count())
    width = -(-count // max(BLOCKS, -(-count * count // TASK_PAIRS)))
    bought = baskets.agg(F.sum(F.size("items"))).first()[0] or 0
    blocks, parts = -(-count // width), max(1, -(-bought // TASK_PURCHASES))
    place = (F.col("block") * parts + F.col("part")).cast("int")
    part = F.pmod(F.xxhash64("customer_id"), F.lit(parts)).cast("int")
    dealt = baskets.select("*", part.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    # Common buyers are the same both ways, so each block counts those with its own and earlier products only.
    until = dealt.withColumn("items", F.filter("items", lambda item: item < (F.col("block") + 1) * width)).where(F.size("items") > 0)
    common = common_buyers(until.repartitionById(blocks * parts, place), count, width, parts)
    common = common.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    rows = dealt.withColumnRenamed("items", "numbers").unionByName(common, allowMissingColumns=True)
    rows = rows.repartitionById(blocks * parts, place).sortWithinPartitions(F.col("item").asc_nulls_last())
    scores = block_scores(rows, count, width, top)

    own = Window.partitionBy("customer_id")
    falling = own.orderBy(F.col("high").desc(), "low", "other")
    lowest = F.min("low").over(falling.rowsBetween(Window.unboundedPreceding, -1))
    level = F.sum(F.col("apart").cast("int")).over(falling.rowsBetween(Window.unboundedPreceding, 0))
    return (
        scores.withColumn("apart", F.coalesce(lowest - F.col("high") >= TIE, F.lit(True)))
        .withColumn("level", level)
        .withColumn("rank", F.row_number().over(own.orderBy("level", "other")).cast("long"))
        .where(F.col("rank") <= top)
        .join(products.select(F.col("item").alias("other"), "stock_code"), "other")
        .select("customer_id", "rank", "stock_code", "score")
    )
