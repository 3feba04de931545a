"""Delimited text scans and sinks round-trip exactly."""

import pytest

from encore.operators import catalog as cat
from encore.plans import similar_users_job
from encore.sources import text_io
from tests.fixtures import ALBUM_ROWS, ARTIST_ROWS, albums


def _write_text(path, lines):
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines))


def test_scan_albums_and_artists(spark, scratch_dir):
    album_lines = [",".join("" if v is None else str(v) for v in r) for r in ALBUM_ROWS]
    artist_lines = [",".join(str(v) for v in r) for r in ARTIST_ROWS]
    artist_lines[-1] += ",surplus"
    _write_text(f"{scratch_dir}/albums.csv", album_lines)
    _write_text(f"{scratch_dir}/artists.csv", artist_lines)
    a = text_io.scan_albums_csv(spark, f"{scratch_dir}/albums.csv")
    ar = text_io.scan_artists_csv(spark, f"{scratch_dir}/artists.csv")
    assert sorted(tuple(r) for r in a.collect()) == sorted(ALBUM_ROWS)
    assert sorted(tuple(r) for r in ar.collect()) == sorted(ARTIST_ROWS)


@pytest.mark.parametrize("scan, line", [
    (text_io.scan_albums_csv, "1,2,t"), (text_io.scan_artists_csv, "1,a"), (text_io.scan_posts_tsv, "a post without a tab")])
def test_a_short_line_fails_with_its_text(spark, scratch_dir, scan, line):
    _write_text(f"{scratch_dir}/short", [line])
    with pytest.raises(Exception, match=f"fields but found . in the line: {line}"):
        scan(spark, f"{scratch_dir}/short").collect()


def test_rows_tsv_round_trip_keeps_empty_quotes_and_unicode(spark, scratch_dir):
    df = spark.createDataFrame(
        [("", 1), ('"q"', 2), ("Åland Islands ", 3), (None, 4)], "name string, n bigint"
    )
    text_io.write_rows_tsv(df, f"{scratch_dir}/out")
    lines = sorted(r.line for r in text_io.read_back_lines(spark, f"{scratch_dir}/out").collect())
    assert lines == sorted(["\t1", '"q"\t2', "Åland Islands \t3", "\t4"])


def test_values_text_writes_null_as_empty_line(spark, scratch_dir):
    df = spark.createDataFrame([("Rock",), ("",), (None,)], "genre string")
    text_io.write_values_text(df, "genre", f"{scratch_dir}/g")
    assert sorted(r.line for r in text_io.read_back_lines(spark, f"{scratch_dir}/g").collect()) == [
        "", "", "Rock"
    ]


def test_single_file_report_keeps_order(spark, scratch_dir):
    text_io.write_rows_tsv(cat.sales_per_genre(albums(spark)), f"{scratch_dir}/r5", single_file=True)
    lines = [r.line for r in text_io.read_back_lines(spark, f"{scratch_dir}/r5").collect()]
    assert lines == ["Pop\t3000000000", "Jazz\t700", "Rock\t700", "Folk\t75", "Rap\t10"]


def test_similar_users_job_from_text_files(spark, scratch_dir):
    # Made-up delivered post file; one line has no tab and goes to quarantine.
    _write_text(
        f"{scratch_dir}/posts_1.tsv",
        ["ann\ta a b  c", "ann\tb", "bob\ta b b b", "cat\ta  a", "dan\tz", "eve\tA b\ta",
         "fay g\tc", "broken line"],
    )
    out = f"{scratch_dir}/recs"
    got = similar_users_job.run(spark, f"{scratch_dir}/posts_1.tsv", out, "ann", 10)
    assert [tuple(r) for r in got.collect()] == [("bob", 3), ("cat", 3), ("eve", 1), ("fay g", 1)]
    again = similar_users_job.run(spark, f"{scratch_dir}/posts_1.tsv", out, "ann", 2)
    assert [tuple(r) for r in again.collect()] == [("bob", 3), ("cat", 3)]
    quarantined = spark.read.parquet(out + "_quarantine").collect()
    assert [r.line for r in quarantined] == ["broken line"]


def test_catalog_result_files_hold_each_report_in_order(spark, data_dir, scratch_dir):
    from encore.plans import catalog, exports

    root = f"{data_dir}/sf0.01"
    out = f"{scratch_dir}/reports"
    listed = {r.file_name: r.n_lines for r in exports.catalog_result_files(spark, root, out).collect()}
    expected = {
        "result_3.tsv": catalog.artists_per_country(spark, root),
        "result_5.tsv": catalog.sales_per_genre(spark, root),
        "result_6.tsv": catalog.top_albums(spark, root),
        "result_7.tsv": catalog.top_albums_with_country(spark, root),
        "result_9.tsv": catalog.artist_mean_score_in_country(spark, root),
    }
    for name, df in expected.items():
        want = [r.line for r in text_io.tsv_lines(df).collect()]
        got = [r.line for r in text_io.read_back_lines(spark, f"{out}/{name}").collect()]
        assert got == want, name
        assert listed[name] == len(want)


def test_exports_read_back(spark, data_dir, scratch_dir):
    from encore.plans import catalog, exports

    root = f"{data_dir}/odd"
    lines = exports.export_artists_per_country_tsv(spark, root, f"{scratch_dir}/apc").collect()
    want = text_io.tsv_lines(catalog.artists_per_country(spark, root)).collect()
    assert sorted(r.line for r in lines) == sorted(r.line for r in want)
    genres = exports.export_genres_text(spark, root, f"{scratch_dir}/g").collect()
    want = [("" if r.genre is None else r.genre) for r in catalog.distinct_genres(spark, root).collect()]
    assert sorted(r.line for r in genres) == sorted(want)
