"""Exact nearest-neighbour and radius searches over planar points, without a cross join.

``probes`` are the query points and ``sites`` are the points searched. Both have finite ``lat`` and
``lon``; sites also have a ``label``. Probe rows must be distinct, and their columns are passed
through. ``by`` lists additional equi-join keys. Both inputs are read more than once, so stage them
if they are expensive to compute.

A grid index pairs each probe with nearby sites. Dense cells are split recursively: subcells outside
the radius are pruned, those fully inside it are counted from their aggregates, and only the rest
are searched further. A probe is therefore never joined to more than ``CELL_CAPACITY`` points of one
cell, and the result still matches a brute-force search.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    struct,
    when,
    width_bucket,
    xxhash64,
)

from rainshed.operators.combine import skew_join, union_all
from rainshed.storage.scratch import stage, stage_counting

CELL_CAPACITY = 256

_SPLITS_PER_AXIS = 4
_SPLITS_PER_BAND = 64
# Pad the radius when assigning sites to cells, so rounding at a cell boundary cannot drop a pair.
_MARGIN = 1.001
# Coordinates beyond this are invalid. They are clamped to the outermost cells and still compared.
_GRID_EDGE = 1e9


def find_nearest_site(
    probes: DataFrame,
    sites: DataFrame,
    radius: float | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return each probe that has a site within the radius (inclusive; unbounded if ``None``).

    Adds the nearest site's ``label`` and squared distance ``d2``, breaking ties by lowest label,
    and ``in_range``, the number of sites within the radius.
    """
    matches = union_all(_search_sites(probes, sites, radius, by, for_nearest=True))
    nearest = F.min(when(isnotnull("d2"), struct("d2", "label")))
    return (
        matches.groupBy(*probes.columns)
        .agg(nearest.alias("nearest"), F.sum("sites").alias("in_range"))
        .select(*probes.columns, "nearest.label", "nearest.d2", "in_range")
    )


def sites_within(
    probes: DataFrame, sites: DataFrame, radius: float, by: Sequence[str] = ()
) -> DataFrame:
    """Return partial counts of ``sites`` within the radius, per probe and ``label``.

    Every matching site is counted exactly once, but a label may be spread over several rows.
    """
    return union_all(_search_sites(probes, sites, radius, by, for_nearest=False)).drop(
        "d2"
    )


def find_labels_by_rank(
    probes: DataFrame, sites: DataFrame, radius: float, by: Sequence[str] = ()
) -> DataFrame:
    """Add the ``label`` at each probe's 1-based ``rank`` among the sites within the radius.

    Labels must be numeric, and ``in_range`` must be the probe's site count. Probes with many sites
    use histogram-based selection to avoid joining every label: count the labels per bucket, then
    narrow to the bucket containing the rank until few sites or a single value remain.
    """
    band_keys, results = [*by, "band"], []
    pending = probes.withColumns(
        {"band": xxhash64(lit(0)), "place": col("rank"), "choices": col("in_range")}
    )
    sites = sites.select(*by, "lat", "lon", "label", xxhash64(lit(0)).alias("band"))
    exceeds_capacity = col("choices") > CELL_CAPACITY
    while True:
        pending, unresolved_count = stage_counting(pending, "ranks", exceeds_capacity)
        results.append(
            _lookup_label_at_position(
                pending.filter(~exceeds_capacity), sites, radius, band_keys
            )
        )
        if not unresolved_count:
            return union_all(results).select(*probes.columns, "label")

        pending = pending.filter(exceeds_capacity)
        sites = skew_join(
            sites, pending.select(band_keys).distinct(), band_keys, "left_semi"
        )
        bound_exprs = [F.min("label").alias("low"), F.max("label").alias("high")]
        band_bounds = sites.groupBy(band_keys).agg(*bound_exprs)
        bucket = width_bucket("label", "low", "high", _SPLITS_PER_BAND)
        sites = stage(
            skew_join(sites, band_bounds, band_keys).withColumn("strip", bucket),
            "bands",
        )
        narrowed = _lookup_label_at_position(
            pending, sites.withColumn("label", col("strip")), radius, band_keys
        )
        # width_bucket returns null for a single-valued band, which needs no further splitting.
        candidate_count = when(isnull("label"), 1).otherwise(col("choices"))
        pending = narrowed.withColumns(
            {"band": xxhash64("band", "label"), "choices": candidate_count}
        )
        pending = pending.drop("label")
        sites = sites.withColumn("band", xxhash64("band", "strip")).drop(
            "strip", "low", "high"
        )


def _lookup_label_at_position(
    probes: DataFrame, sites: DataFrame, radius: float, by: Sequence[str]
) -> DataFrame:
    """Look up the ``label`` at position ``place`` among each probe's sites, sorted by label.

    Sets ``choices`` to that label's site count and ``place`` to the position within those sites.
    """
    by_label = sites_within(probes, sites, radius, by).groupBy(*probes.columns, "label")
    label_window = Window.partitionBy(*probes.columns).orderBy("label")
    preceding_count = F.sum("sites").over(label_window) - col("sites")
    return (
        by_label.agg(F.sum("sites").alias("sites"))
        .withColumns({"place": col("place") - preceding_count, "choices": col("sites")})
        .filter("place BETWEEN 1 AND sites")
        .drop("sites")
    )


def _search_sites(
    probes: DataFrame,
    sites: DataFrame,
    radius: float | None,
    by: Sequence[str],
    for_nearest: bool,
) -> Iterator[DataFrame]:
    """Yield matches of probe, ``label``, ``sites`` and ``d2``, counting each site in range once.

    ``d2`` is null where a whole cell was counted. A probe-cell pair has ``counting`` set to false
    when the cell was already counted but may still contain the probe's nearest site.
    """
    limit = float("inf") if radius is None else radius * radius
    cell_keys = ["cell", *by]
    probe_cols = probes.columns
    probe_cells, points = _assign_grid_cells(probes, sites, radius, by)
    d2 = _squared_distance(col("lat") - col("site_lat"), col("lon") - col("site_lon"))
    site_count = when(col("counting"), col("sites")).otherwise(0).alias("sites")

    def join_within_radius(probe_cells: DataFrame, points: DataFrame) -> DataFrame:
        pairs = probe_cells.join(points.hint("merge"), cell_keys).filter(d2 <= limit)
        return pairs.select(*probe_cols, "label", site_count, d2.alias("d2"))

    dense_cells = _bounding_boxes(points, cell_keys).filter(
        col("points") > CELL_CAPACITY
    )
    while not dense_cells.isEmpty():
        dense_cells = stage(dense_cells, "crowded-cells")
        yield join_within_radius(
            probe_cells, points.join(dense_cells, cell_keys, "left_anti")
        )

        points = stage(
            _split_cells(points.join(dense_cells, cell_keys), by, for_nearest),
            "split-cells",
        )
        subcells = _bounding_boxes(points, [*cell_keys, "outer_cell"])
        expanded = stage(
            _expand_to_subcells(
                probe_cells, subcells, probe_cols, by, limit, for_nearest
            ),
            "opened-cells",
        )
        enclosed = expanded.filter("counting AND enclosed")
        yield skew_join(
            enclosed, _merge_sites(points, cell_keys, for_nearest), cell_keys
        ).select(*probe_cols, "label", "sites", lit(None).cast("double").alias("d2"))

        probe_cells = expanded.withColumn("counting", expr("counting AND NOT enclosed"))
        probe_cells = probe_cells.filter("counting OR promising").drop(
            "enclosed", "promising"
        )
        dense_cells = subcells.drop("outer_cell").filter(col("points") > CELL_CAPACITY)
        dense_cells = dense_cells.filter("lat_min < lat_max OR lon_min < lon_max")
    yield join_within_radius(probe_cells, points)


def _squared_distance(lat_difference: Column, lon_difference: Column) -> Column:
    return lat_difference * lat_difference + lon_difference * lon_difference


def _assign_grid_cells(
    probes: DataFrame, sites: DataFrame, radius: float | None, by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Assign each probe to its cell, and replicate each site to the four cells within its range."""
    probe_cells = probes.withColumn("counting", lit(True))
    points = sites.selectExpr(
        *by, "lat AS site_lat", "lon AS site_lon", "label", "1L AS sites"
    )
    if radius is None:
        global_cell = xxhash64(*by, lit(0))
        return probe_cells.withColumn("cell", global_cell), points.withColumn(
            "cell", global_cell
        )
    if radius <= 0:
        raise ValueError("The radius must be positive")
    padded_radius = radius * _MARGIN

    def to_grid_index(degrees: Column) -> Column:
        clamped = greatest(least(degrees, lit(_GRID_EDGE)), lit(-_GRID_EDGE))
        return floor(clamped / (2 * padded_radius))

    def explode_grid_indexes(coord_col: str) -> Column:
        return explode(
            sequence(
                to_grid_index(col(coord_col) - padded_radius),
                to_grid_index(col(coord_col) + padded_radius),
            )
        )

    return (
        probe_cells.withColumn(
            "cell", xxhash64(*by, to_grid_index(col("lat")), to_grid_index(col("lon")))
        ),
        points.withColumn("_row", explode_grid_indexes("site_lat"))
        .withColumn("_column", explode_grid_indexes("site_lon"))
        .withColumn("cell", xxhash64(*by, "_row", "_column"))
        .drop("_row", "_column"),
    )


def _bounding_boxes(points: DataFrame, cell_keys: Sequence[str]) -> DataFrame:
    """Return each cell's point count and bounding box."""
    return points.groupBy(*cell_keys).agg(
        count("*").alias("points"),
        F.min("site_lat").alias("lat_min"),
        F.max("site_lat").alias("lat_max"),
        F.min("site_lon").alias("lon_min"),
        F.max("site_lon").alias("lon_max"),
    )


def _merge_sites(
    points: DataFrame, keys: Sequence[str], for_nearest: bool
) -> DataFrame:
    """Sum site counts per key and label. Nearest searches use the lowest label, which wins ties."""
    total = F.sum("sites").alias("sites")
    if for_nearest:
        return points.groupBy(*keys).agg(F.min("label").alias("label"), total)
    return points.groupBy(*keys, "label").agg(total)


def _split_cells(
    points_with_bounds: DataFrame, by: Sequence[str], for_nearest: bool
) -> DataFrame:
    """Assign points to subcells of their cell's bounding box, merging coincident points."""
    axis_buckets = [
        width_bucket(f"site_{axis}", f"{axis}_min", f"{axis}_max", _SPLITS_PER_AXIS)
        for axis in ("lat", "lon")
    ]
    reassigned = points_with_bounds.withColumn("outer_cell", col("cell"))
    reassigned = reassigned.withColumn("cell", xxhash64("outer_cell", *axis_buckets))
    return _merge_sites(
        reassigned, [*by, "outer_cell", "cell", "site_lat", "site_lon"], for_nearest
    )


def _expand_to_subcells(
    probe_cells: DataFrame,
    subcells: DataFrame,
    probe_cols: Sequence[str],
    by: Sequence[str],
    limit: float,
    for_nearest: bool,
) -> DataFrame:
    """Expand probe-cell pairs to their subcells, pruning those that cannot affect the result."""
    min_deltas = [
        expr(f"greatest({x}_min - {x}, {x} - {x}_max, 0D)") for x in ("lat", "lon")
    ]
    max_deltas = [
        expr(f"greatest({x} - {x}_min, {x}_max - {x})") for x in ("lat", "lon")
    ]
    min_d2 = _squared_distance(*min_deltas)
    max_d2 = _squared_distance(*max_deltas)
    may_contain_nearest = min_d2 <= F.min(max_d2).over(Window.partitionBy(*probe_cols))
    return (
        probe_cells.withColumnRenamed("cell", "outer_cell")
        .join(subcells, [*by, "outer_cell"])
        .filter(min_d2 <= limit)
        .select(
            *probe_cols,
            "cell",
            "counting",
            (max_d2 <= limit).alias("enclosed"),
            (may_contain_nearest if for_nearest else lit(False)).alias("promising"),
        )
        .filter("counting OR promising")
    )
