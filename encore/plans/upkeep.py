"""Upkeep of the catalogue from delivered lines: refresh, history, charts, labels and delivery audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.config import job_path
from encore.operators import deliveries, history, labels, upsert
from encore.operators.catalog import orphan_albums
from encore.operators.refresh import count_changes
from encore.plans.exports import write_reports
from encore.plans.ingest import ALBUM_UPSERT_SQL, ARTIST_UPSERT_SQL, _fields, _ingest_sql, _parsed_sql
from encore.schemas import ALBUM_COLUMNS
from encore.sources import lines as L
from encore.sources.tables import list_version, new_version, newest_version, publish, read_table


def catalog_refresh(
    spark: SparkSession, root: str, target: str | None = None, country: str = "Norway", k: int = 10
) -> DataFrame:
    """Merge all delivered lines into both tables, renew the reports, and count what changed.

    ``target`` keeps a version of the catalogue for each run: the merged tables
    ``artists`` and ``albums``, the five ``reports`` computed from them, and the
    quarantined lines. A version becomes current as a whole once all of it is
    written. Later runs start from the newest version, the first from the tables
    of ``root``; running again with the same lines adds and changes nothing.
    Without ``target`` every run starts from ``root``.

    Returns one row for each table: distinct ids before, added, changed,
    unchanged and after, albums without a known artist, and quarantined lines.
    """
    folder = target or new_version(job_path(spark, "catalog_refresh", root))
    current, version = newest_version(spark, folder), new_version(folder)
    counts = []
    for name, parse, merge in (("artists", L.artist_ingest, upsert.artist_upsert), ("albums", L.album_ingest, upsert.album_upsert)):
        good, bad = parse(read_table(spark, root, f"{name[:-1]}_lines"))
        old = read_table(spark, root, name) if current is None else spark.read.parquet(f"{current}/{name}")
        bad.write.parquet(f"{version}/quarantine_{name}")
        merge(old, good).write.parquet(f"{version}/{name}")
        counts.append((name, old, spark.read.parquet(f"{version}/{name}"), spark.read.parquet(f"{version}/quarantine_{name}")))
    artists, albums = counts[0][2], counts[1][2]
    write_reports(albums, artists, f"{version}/reports", country, k)
    list_version(spark, version)

    rows = []
    for name, old, merged, bad in counts:
        orphans = orphan_albums(albums, artists).count() if name == "albums" else None
        rows.append(count_changes(old, merged).select(
            F.lit(name).alias("table_name"), "*", F.lit(orphans).cast("long").alias("n_orphans"), F.lit(bad.count()).cast("long").alias("n_quarantined")))
    return rows[0].unionByName(rows[1])


def _album_versions(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    good, bad = L.album_ingest(read_table(spark, root, "album_lines"))
    return history.row_versions(read_table(spark, root, "albums"), good, ALBUM_COLUMNS), good, bad


def album_history(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every version of every album with the time it was valid; ``operators.history.as_of`` reads a past state."""
    out = new_version(out_dir or job_path(spark, "album_history", root))
    versions, _, bad = _album_versions(spark, root)
    bad.write.parquet(f"{out}/quarantine")
    versions.write.parquet(f"{out}/albums")
    return spark.read.parquet(f"{out}/albums")


def bestseller_chart(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The k best-selling albums of each month of deliveries, with movement, best place and months on the chart."""
    versions, good, _ = _album_versions(spark, root)
    return history.bestseller_chart(versions, good, k)


def catalog_label_cleanup(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Unite spelling variants of album genres and artist countries; return every value with its label.

    The cleaned tables are published as new versions below ``target``.
    """
    folder = target or job_path(spark, "catalog_label_cleanup", root)
    found = []
    for name, column in (("albums", "genre"), ("artists", "country")):
        table = read_table(spark, root, name)
        elected = publish(labels.elect_labels(table, column), f"{folder}/{column}_labels")
        publish(labels.apply_labels(table, column, elected), f"{folder}/{name}")
        found.append(elected.select(F.lit(column).alias("column_name"), "value", "label", "n_ids"))
    return found[0].unionByName(found[1])


def catalog_lines_replay_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per delivered file and time, the lines accepted, quarantined, superseded by later deliveries, and current."""
    kinds = (("artists", L.parse_artist_lines), ("albums", L.parse_album_lines))
    artists, albums = (
        deliveries.replay_audit(parse(read_table(spark, root, f"{name[:-1]}_lines"))).select(
            F.lit(name).alias("source"), "file_name", "delivered_at",
            "n_lines", "n_accepted", "n_quarantined", "n_superseded", "n_current")
        for name, parse in kinds)
    return artists.unionByName(albums)


# Reference SQL (DuckDB).

_NAMES = ", ".join(ALBUM_COLUMNS)
ALBUM_HISTORY_SQL = f"""
WITH lines AS ({_ingest_sql("album_lines", _fields()[0])}),
states AS (
  SELECT DISTINCT {_NAMES}, NULL::TIMESTAMP AS valid_from FROM albums
  UNION ALL
  SELECT {_NAMES}, delivered_at::TIMESTAMP FROM (
    SELECT *, row_number() OVER (PARTITION BY id, delivered_at ORDER BY file_name DESC, line_no DESC) AS r FROM lines)
  WHERE r = 1),
marked AS (
  SELECT *, row({_NAMES}) IS DISTINCT FROM lag(row({_NAMES})) OVER (PARTITION BY id ORDER BY valid_from NULLS FIRST) AS is_new
  FROM states)
SELECT {_NAMES}, CAST(row_number() OVER w AS INTEGER) AS version, valid_from, lead(valid_from) OVER w AS valid_to
FROM marked WHERE is_new WINDOW w AS (PARTITION BY id ORDER BY valid_from NULLS FIRST)
"""

BESTSELLER_CHART_SQL = f"""
WITH history AS ({ALBUM_HISTORY_SQL}),
span AS (SELECT date_trunc('month', min(delivered_at)) AS a, date_trunc('month', max(delivered_at)) AS b
         FROM ({_ingest_sql("album_lines", _fields()[0])})),
months AS (SELECT CAST(unnest(generate_series(a::TIMESTAMP, b::TIMESTAMP, INTERVAL 1 MONTH)) AS DATE) AS month FROM span),
state AS (
  SELECT month, id, album_title, num_of_sales,
         row_number() OVER (PARTITION BY month, id ORDER BY version DESC) AS newest
  FROM months, history WHERE valid_from IS NULL OR valid_from < month + INTERVAL 1 MONTH),
chart AS (
  SELECT * FROM (
    SELECT month, row_number() OVER (PARTITION BY month ORDER BY num_of_sales DESC, id) AS rank,
           id AS album_id, album_title, num_of_sales
    FROM state WHERE newest = 1 AND num_of_sales IS NOT NULL)
  WHERE rank <= 10)
SELECT c.month, c.rank, c.album_id, c.album_title, c.num_of_sales,
       (SELECT p.rank FROM chart p WHERE p.album_id = c.album_id AND p.month = c.month - INTERVAL 1 MONTH) AS previous_rank,
       (SELECT min(p.rank) FROM chart p WHERE p.album_id = c.album_id AND p.month <= c.month) AS best_rank,
       (SELECT count(*) FROM chart p WHERE p.album_id = c.album_id AND p.month <= c.month) AS months_on_chart
FROM chart c
"""

_FORM = r"regexp_replace(lower(value), '[-\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g')"
CATALOG_LABEL_CLEANUP_SQL = f"""
WITH counted AS (
  SELECT 'genre' AS column_name, genre AS value, count(DISTINCT id) AS n_ids FROM albums WHERE genre IS NOT NULL GROUP BY genre
  UNION ALL
  SELECT 'country', country, count(DISTINCT id) FROM artists WHERE country IS NOT NULL GROUP BY country)
SELECT column_name, value,
       first_value(value) OVER (PARTITION BY column_name, {_FORM} ORDER BY n_ids DESC, value) AS label, n_ids
FROM counted
"""


def _audit_sql(source: str, fields) -> str:
    table = f"{source[:-1]}_lines"
    return f"""
SELECT '{source}' AS source, d.file_name, d.delivered_at, count(*) AS n_lines, count(*) FILTER (reason IS NULL) AS n_accepted,
       count(reason) AS n_quarantined,
       count(*) FILTER (reason IS NULL AND (d.delivered_at, d.file_name) < (l.latest.t, l.latest.f)) AS n_superseded,
       count(*) FILTER (reason IS NULL AND (d.delivered_at, d.file_name, d.line_no) = (l.latest.t, l.latest.f, l.latest.n)) AS n_current
FROM (SELECT DISTINCT id, file_name, line_no, delivered_at, reason FROM ({_parsed_sql(table, fields)})) d
LEFT JOIN (SELECT id, max({{'t': delivered_at, 'f': file_name, 'n': line_no}}) AS latest
           FROM ({_parsed_sql(table, fields)}) WHERE reason IS NULL GROUP BY id) l USING (id)
GROUP BY ALL"""


CATALOG_LINES_REPLAY_AUDIT_SQL = f"{_audit_sql('artists', _fields()[1])} UNION ALL {_audit_sql('albums', _fields()[0])}"


def _refresh_sql(name: str, merged: str, orphans: str, fields) -> str:
    columns = ", ".join(n for n, _ in fields)
    return f"""
SELECT '{name}' AS table_name, count(o.id) AS n_before, count(*) FILTER (o.id IS NULL) AS n_added,
       count(*) FILTER (o.id IS NOT NULL AND o.v IS DISTINCT FROM m.v) AS n_changed,
       count(*) FILTER (o.id IS NOT NULL AND o.v IS NOT DISTINCT FROM m.v) AS n_unchanged, count(*) AS n_after,
       {orphans} AS n_orphans, (SELECT count(*) FROM ({_parsed_sql(name[:-1] + '_lines', fields)}) WHERE reason IS NOT NULL) AS n_quarantined
FROM (SELECT id, row({columns}) AS v FROM ({merged})) m
LEFT JOIN (SELECT DISTINCT id, row({columns}) AS v FROM {name}) o ON o.id = m.id"""


CATALOG_REFRESH_SQL = f"""
{_refresh_sql("artists", ARTIST_UPSERT_SQL, "CAST(NULL AS BIGINT)", _fields()[1])}
UNION ALL
{_refresh_sql("albums", ALBUM_UPSERT_SQL,
              f"(SELECT count(*) FROM ({ALBUM_UPSERT_SQL}) a WHERE NOT EXISTS (SELECT 1 FROM ({ARTIST_UPSERT_SQL}) b WHERE b.id = a.artist_id))",
              _fields()[0])}
"""
