"""Where each request is: place data that the clean table leaves out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from civicflow.functions.text import clean_text, collapse_ws, nullify_placeholder, title_words
from civicflow.operators.cleaning import latest_per_key, prepare_records

_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
_BOARD = r"^([0-9]+) (.+)\z"


def _number(text: Column) -> Column:
    value = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def with_places(raw: DataFrame) -> DataFrame:
    """Raw rows with typed coordinates, address, zip code and community board.

    The source sends the location as an object whose address is again JSON
    text.  A member that is missing or malformed at either level is null, and
    so are coordinates that are no numbers and boards in any other form than
    ``<number> <borough>``.
    """
    texts = ", ".join(f"{name} string" for name in ("latitude", "longitude", "human_address"))
    opened = raw.withColumn("_location", F.from_json("location", texts)).withColumn(
        "_address", F.from_json("_location.human_address", "address string, zip string")).withColumn(
        "_board", collapse_ws("community_board"))
    is_board = F.col("_board").rlike(_BOARD)
    return opened.withColumns({
        "latitude": _number(F.col("_location.latitude")),
        "longitude": _number(F.col("_location.longitude")),
        "address": clean_text(F.col("_address.address")),
        "zip": clean_text(F.col("_address.zip")),
        "board_number": F.when(is_board, F.regexp_extract("_board", _BOARD, 1).try_cast("int")),
        "board_borough": F.when(is_board, nullify_placeholder(title_words(F.regexp_extract("_board", _BOARD, 2)))),
    }).drop("_location", "_address", "_board")


PLACE_COLUMNS = ("latitude", "longitude", "address", "zip", "board_number", "board_borough")


def request_places(raw: DataFrame) -> DataFrame:
    """The place of every request, as its latest version gives it.

    Versions equal in all cleaned columns are told apart by their places, the
    greatest first, so the choice never depends on the order of rows.
    """
    versions = prepare_records(with_places(raw), keep=PLACE_COLUMNS)
    return latest_per_key(versions).select("complaint_id", *PLACE_COLUMNS)


def _cell(degrees: str) -> Column:
    """The lower edge of a coordinate's cell in hundredths of a degree.

    Comparing with the edge itself keeps points on an edge in the cell above it,
    which a rounded product such as 0.29 * 100 would not.
    """
    nearest = F.round(F.col(degrees) * 100)
    return F.when(nearest / 100 <= F.col(degrees), nearest).otherwise(nearest - 1).cast("int")


def _with_neighbours(cells: DataFrame, *keys: str) -> DataFrame:
    """Per cell: its own ``value`` and the sum over it and its eight neighbours."""
    step = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    spread = (cells.withColumn("_north", F.explode(step)).withColumn("_east", F.explode(step))
                   .withColumn("_own", F.when((F.col("_north") == 0) & (F.col("_east") == 0), F.col("value")))
                   .withColumns({"cell_south": F.col("cell_south") + F.col("_north"),
                                 "cell_west": F.col("cell_west") + F.col("_east")}))
    return (spread.groupBy(*keys, "cell_south", "cell_west")
                  .agg(F.sum("_own").alias("own"), F.sum("value").alias("around")).where("own is not null"))


def hot_spots(raw: DataFrame) -> DataFrame:
    """How far each type of request exceeds chance around each cell of 0.01 degrees.

    The score is the Getis-Ord statistic of a cell with its neighbours, among
    all cells that hold any request: above 2 or so, the type clusters there.
    It is null where a type is spread evenly or the neighbourhood is the whole
    area.  Requests without valid coordinates are left out.
    """
    latest = latest_per_key(prepare_records(with_places(raw), keep=("latitude", "longitude")))
    counts = (latest.where("abs(latitude) <= 90 and abs(longitude) <= 180")
                    .groupBy("complaint_type", _cell("latitude").alias("cell_south"), _cell("longitude").alias("cell_west"))
                    .agg(F.count("*").alias("value")))
    area = counts.select("cell_south", "cell_west").distinct().withColumn("value", F.lit(1))
    sizes = _with_neighbours(area).select("cell_south", "cell_west", F.col("around").alias("k"))
    of_type = Window.partitionBy("complaint_type")
    scored = (_with_neighbours(counts, "complaint_type")
              .withColumns({"total": F.sum("own").over(of_type), "squares": F.sum(F.col("own") * F.col("own")).over(of_type)})
              .join(sizes, ["cell_south", "cell_west"])
              .withColumn("n", area.agg(F.count("*")).scalar()))
    score = F.expr("""case when k < n and n * squares > total * total then
        (around - k * total / n) / (sqrt(n * squares - total * total) / n * sqrt((n * k - k * k) / (n - 1))) end""")
    return scored.select("complaint_type", "cell_south", "cell_west", F.col("own").alias("request_count"), score.alias("z_score"))
