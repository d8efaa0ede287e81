"""Documents ordered along a Hilbert curve and cut into shards of equal size.

Language, source and size of a document are its place in a cube with 32 steps a side. The
steps hold about equally many documents each and keep the values' order. A Hilbert curve
visits all cells of the cube, each next to the last one, so a run along the curve spans a
short range of every dimension. A reader that filters on any of them can then skip most
files by their smallest and largest values.

The order is cut where the bytes (text and ``ROW_BYTES`` for each row) reach the next
multiple of a shard's share: shards differ by about one document, whatever share of the rows
one cell holds. No task sorts more than about ``BLOCK`` documents of a cell. Larger cells are
divided by a hash of the document's id, and running totals of cells and blocks give every
document its place in the whole order.

All steps are Spark expressions, joins and windows over a narrow table without texts. The
driver gets at most 31 cut values a dimension, and broadcasts are limited to one row for
each of the 32,768 cells.

Defined cases: null texts have no bytes but count as rows; a null language or source sorts
first. Repeated rows get a place each. A text larger than a shard's share leaves the next
shard smaller or empty. An empty table gives an empty result. Other columns do not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cropspark.operators.ranking import ranked_values
from cropspark.session import work_dir
from cropspark.sources.tables import read_table

SHARDS = 40
ROW_BYTES = 16
DIMENSIONS = ("lang", "source", "length")
STEP_BITS = 5
BLOCK = 1 << 12


def _curve_steps() -> list[int]:
    """How the curve passes the eight corners of a cell: for each orientation and corner, the corner's place and the next orientation.

    An orientation is the corner where the curve enters (0 to 7) and the axis along which
    it leaves (0 to 2). Within a cell the corners follow a Gray code, turned and mirrored to it.
    """
    axes, corners = 3, 8

    def turned(corner: int, by: int) -> int:
        return (corner << by % axes | corner >> -by % axes) & (corners - 1)

    places = {place ^ place >> 1: place for place in range(corners)}
    steps = []
    for entry in range(corners):
        for axis in range(axes):
            for corner in range(corners):
                place = places[turned(corner ^ entry, -(axis + 1))]
                even = 2 * ((place - 1) // 2) if place else 0
                odd = place if place % 2 else max(place - 1, 0)
                along = (~odd & odd + 1).bit_length() - 1 if place else 0
                next_entry = entry ^ turned(even ^ even >> 1, axis + 1)
                steps.append(((next_entry * axes + (axis + along + 1) % axes) << 3) + place)
    return steps


def curve_index(x: Column, y: Column, z: Column, bits: int = STEP_BITS) -> Column:
    """Place of the cell (x, y, z) on a Hilbert curve through a cube with 2**bits cells a side."""
    corners = [
        sum(F.shiftright(axis.cast("long"), level).bitwiseAND(F.lit(1)) * (1 << number) for number, axis in enumerate((x, y, z)))
        for level in reversed(range(bits))
    ]
    steps = F.array(*map(F.lit, _curve_steps())).cast("array<long>")

    def further(done: Column, corner: Column) -> Column:
        step = F.get(steps, (done["orientation"] * 8 + corner).cast("int"))
        place = done["place"] * 8 + step.bitwiseAND(F.lit(7))
        return F.struct(place.alias("place"), F.shiftright(step, 3).alias("orientation"))

    start = F.struct(F.lit(0).cast("long").alias("place"), F.lit(0).cast("long").alias("orientation"))
    return F.aggregate(F.array(*corners), start, further, lambda done: done["place"])


def dimension_cuts(rows: DataFrame, dimensions: tuple[str, ...] = DIMENSIONS, steps: int = 1 << STEP_BITS) -> dict[str, list[str]]:
    """For each dimension, the values at which a new step begins; steps hold about equally many rows."""
    named = F.array(*[F.struct(F.lit(name).alias("name"), F.col(name).alias("value")) for name in dimensions])
    counts = rows.select(F.explode(named).alias("one")).groupBy("one.name", "one.value").agg(F.count("*").alias("rows"))
    first, end = (F.ceil(F.col(rank) * steps / F.col("total")) for rank in ("first", "end"))
    cuts = ranked_values(counts, "rows").withColumn("end", F.col("last") + 1).where((first < end) & (F.col("first") > 0))
    found = {name: [] for name in dimensions}
    for row in cuts.select("name", "value").collect():
        found[row.name].append(row.value)
    return {name: sorted(values, key=str.encode) for name, values in found.items()}


def _step(name: str, cuts: list[str]) -> Column:
    if not cuts:
        return F.lit(0)
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col(name)))


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every document; slots count from 0 in each shard."""
    spark, path = docs.sparkSession, work_dir(docs.sparkSession, "shards")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    checksum = F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8"))
    strings = {name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("lang", "source")}
    rows = docs.select("doc_id", size.alias("size"), checksum.alias("text_crc32"), *strings.values())
    # Zeros in front make digits sort like numbers.
    rows.withColumn("length", F.lpad(F.col("size").cast("string"), 12, "0")).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    cuts = dimension_cuts(rows)
    rows = rows.select("doc_id", "size", "text_crc32", curve_index(*(_step(name, cuts[name]) for name in DIMENSIONS)).alias("cell"))

    before = Window.orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy("cell").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
    cells = cells.select(
        "cell",
        F.ceil(F.col("rows") / BLOCK).alias("blocks"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("cell_row"),
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("cell_byte"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    mixed = F.xxhash64("doc_id")
    rows = rows.join(F.broadcast(cells), "cell").withColumn("block", F.pmod(mixed, "blocks"))

    blocks = rows.groupBy("cell", "block").agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"))
    before = Window.partitionBy("cell").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "cell",
        "block",
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("block_row"),
        F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("block_byte"),
    )
    order = Window.partitionBy("cell", "block").orderBy("text_crc32", "doc_id", "size")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumns({"own_row": F.row_number().over(order) - 1, "own_byte": F.coalesce(F.sum("size").over(before), F.lit(0))})
    rows = rows.join(blocks, ["cell", "block"])
    middle = F.col("cell_byte") + F.col("block_byte") + F.col("own_byte") + F.expr("size div 2")
    shard = (middle.cast("decimal(28,0)") * shards / F.col("all_bytes")).cast("int")
    placed = rows.select(
        "doc_id", "size", "text_crc32", shard.alias("shard"), (F.col("cell_row") + F.col("block_row") + F.col("own_row")).alias("row")
    )
    placed.write.parquet(f"{path}/placed")
    placed = spark.read.parquet(f"{path}/placed")
    # One row a shard.
    first = F.broadcast(placed.groupBy("shard").agg(F.min("row").alias("first_row")))
    return placed.join(first, "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first_row")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write ``docs`` as Parquet, one folder a shard, in the order of the curve.

    A shard is written by as many tasks as its size needs. Rows that share a doc_id are
    written next to each other.
    """
    places = shard_documents(docs, shards).groupBy("doc_id").agg(F.min(F.struct("shard", "slot")).alias("_place"))
    ordered = docs.join(places, "doc_id").withColumns({"shard": F.col("_place.shard"), "_slot": F.col("_place.slot")}).drop("_place")
    ordered = ordered.repartitionByRange("shard", "_slot").sortWithinPartitions("shard", "_slot").drop("_slot")
    ordered.write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document; shards are near equal in bytes."""
    placed = shard_documents(read_table(spark, tables_dir, "documents"))
    law, none = F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    return placed.select("doc_id", "size", "text_crc32", law, "shard", "slot", none)
