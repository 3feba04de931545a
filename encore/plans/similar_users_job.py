"""Command-line job: recommend the users who write most like one user.

    python -m encore.plans.similar_users_job --input PATH --output PATH \
        --user NAME [--k 10] [--format text|lines]

``--input`` is either delivered tab-separated post files (``text``: a file,
folder or glob of ``user<TAB>text`` lines) or a Parquet table of delivered
lines with columns file_name, line_no, line (``lines``). Lines without a tab
are quarantined next to the output (``<output>_quarantine``). Every valid
line counts as one post. Scores use single-space tokens (empty tokens count).
The output folder is replaced with ``user_name<TAB>score`` lines, best first.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.params import check_k
from encore.operators.similarity import overlap_scores
from encore.sources import lines as L
from encore.sources import text_io


def _scores(posts: DataFrame, user: str, k: int) -> DataFrame:
    """Top k other users by overlap of single-space tokens; every line counts."""
    words = posts.select("user_name", F.explode(F.split("text", " ", -1)).alias("term"))
    is_target = F.col("user_name") == F.lit(user)
    target = (
        words.where(is_target).groupBy("term").agg(F.count(F.lit(1)).alias("n_target"))
    )
    return (
        overlap_scores(words.where(~is_target), target)
        .orderBy(F.desc("score"), F.asc("user_name"))
        .limit(check_k(k))
    )


def run(
    spark: SparkSession, input_path: str, output_path: str, user: str, k: int = 10,
    input_format: str = "text",
) -> DataFrame:
    """Run the job and return the written rows, read back as (user_name, score)."""
    if input_format == "lines":
        lines = spark.read.parquet(input_path).select("file_name", "line_no", "line")
    elif input_format == "text":
        lines = text_io.read_lines(spark, input_path).withColumn(
            "line_no", F.lit(None).cast("bigint")
        )
    else:
        raise ValueError("input_format must be 'text' or 'lines'")
    posts, bad = L.post_ingest(lines)
    bad.write.mode("overwrite").parquet(output_path.rstrip("/") + "_quarantine")
    text_io.write_rows_tsv(_scores(posts, user, k), output_path, single_file=True)
    parts = F.split(F.col("line"), "\t", -1)
    return text_io.read_back_lines(spark, output_path).select(
        F.get(parts, 0).alias("user_name"), F.get(parts, 1).cast("bigint").alias("score")
    )


def similar_users_job(
    spark: SparkSession, root: str, user: str, k: int = 10, out_dir: str | None = None
) -> DataFrame:
    """The job over the ``post_lines`` table of ``root``."""
    from encore.config import job_path
    from encore.sources.tables import table_path

    out = out_dir or job_path(spark, "similar_users_job", root, user, k)
    return run(spark, table_path(root, "post_lines"), f"{out}/recommendations", user, k, "lines")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--user", required=True)
    parser.add_argument("--k", type=int, default=10)
    parser.add_argument("--format", choices=["text", "lines"], default="text")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("similar_users_job").getOrCreate()
    rows = run(spark, args.input, args.output, args.user, args.k, args.format)
    for row in rows.collect():
        print(f"{row.user_name}\t{row.score}")
    return 0


if __name__ == "__main__":
    sys.exit(main())


# Reference SQL (DuckDB): the job over the post_lines table for one user, k = 10.
SIMILAR_USERS_JOB_SQL = """
WITH p AS (
  SELECT split_part(line, chr(9), 1) AS user_name, string_split(line, chr(9))[2] AS text
  FROM post_lines WHERE strpos(line, chr(9)) > 0),
c AS (
  SELECT user_name, t AS term, count(*) AS n
  FROM p, unnest(string_split(text, ' ')) AS u(t) GROUP BY user_name, t),
t AS (SELECT term, n FROM c WHERE user_name = 'loopcast_daily')
SELECT c.user_name, CAST(sum(least(c.n, t.n)) AS BIGINT) AS score
FROM c JOIN t ON c.term = t.term
WHERE c.user_name <> 'loopcast_daily'
GROUP BY c.user_name ORDER BY score DESC, c.user_name LIMIT 10
"""
