"""The whole history-report job: resolve every request, compute the content
of its kind, and write one text or HTML document per manifest entry.

Documents are assembled per file from their (bounded) report rows and
written by the executors with the file system named by ``out_dir``'s URI,
to ``<out_dir>/<kind>/<db>/<file name>``; the per-request outcome is kept in
``<out_dir>/_outcome``. Rewriting a file is idempotent, so
a retried task or a rerun of the job rewrites the same files. A request that
fails to resolve is reported with its status and writes nothing; it never
stops the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.functions.checkpoint import cut_lineage
from fleetlens.operators import workload as wl


def _cells(cols: list[str]) -> Column:
    return F.array(*[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def _content(kind: str, df: DataFrame, per_instance: bool) -> tuple[str, list[str], DataFrame]:
    cols = [c for c in df.columns if c != "request_id"]
    label = F.col("inst_id").cast("string") if per_instance else F.lit(None).cast("string")
    key = kind if per_instance or kind != "ASH" else "ASH/global"
    rows = df.select(
        F.lit(kind).alias("kind"), "request_id", label.alias("doc_label"),
        _cells(cols).alias("cells"),
        F.row_number().over(Window.partitionBy("request_id", label).orderBy(*cols)).alias("sort_key"),
    )
    return key, cols, rows


def report_contents(windows: DataFrame, act: DataFrame, deltas: DataFrame, samples: DataFrame,
                    instances: DataFrame, advisor_tasks: DataFrame | None = None) -> tuple[DataFrame, dict[str, list[str]]]:
    """Report rows of every request as cells, tagged with the document they
    go to, and the column names of each document kind (``ASH/global`` for
    the whole-database activity report)."""
    parts = [
        _content("AWR", wl.workload_report(windows, deltas), True),
        _content("AWR_GLOBAL", wl.workload_report_global(windows, deltas), False),
        _content("AWR_DIFF", wl.workload_diff(windows, deltas), False),
        _content("AWR_DIFF_GLOBAL", wl.workload_diff_global(windows, deltas), False),
        _content("SQLRPT", wl.sql_report(windows, deltas), True),
        _content("ASH", wl.activity_report(act.filter(F.col("inst_a").isNotNull()), samples), True),
        _content("ASH", wl.activity_report_global(act.filter(F.col("inst_a").isNull()), samples), False),
        _content("ADDM", wl.advisor_reports(windows, instances, advisor_tasks).withColumn(
            "inst_id", F.when(F.col("inst_label") != "ALL_INST", F.col("inst_label").cast("long"))
        ).select("request_id", "inst_id", "task_name", "begin_snap", "report_text"), True),
    ]
    headers = {key: cols for key, cols, _ in parts}
    out = parts[0][2]
    for _, _, rows in parts[1:]:
        out = out.unionByName(rows)
    return out, headers


def _needed_rows(windows: DataFrame, act: DataFrame, deltas: DataFrame, samples: DataFrame):
    """Reduce the two large inputs to the rows some request window needs, in
    one semi join each, and keep them (memory, spilling to disk): every
    report kind then reads these small tables instead of scanning the full
    history again. A lost block is recomputed from the same semi join."""
    snaps = windows.filter((F.col("status") == "ok") & (F.col("end_snap") > F.col("begin_snap"))).select(
        "db", "dbid", F.explode(F.sequence(F.col("begin_snap") + 1, F.col("end_snap"))).alias("snap_id")
    ).distinct()
    hours = act.filter((F.col("status") == "ok") & (F.col("end_time") > F.col("begin_time"))).select(
        "db", F.explode(F.sequence(wl.hour_start("begin_time"), wl.hour_start("end_time"),
                                   F.expr("INTERVAL 1 HOUR"))).alias("hour")
    ).distinct()
    d = deltas.join(snaps, ["db", "dbid", "snap_id"], "left_semi")
    s = samples.withColumn("_hour", wl.hour_start("captured_at")).join(
        hours.withColumnRenamed("hour", "_hour"), ["db", "_hour"], "left_semi"
    ).drop("_hour")
    return d.persist(StorageLevel.MEMORY_AND_DISK), s.persist(StorageLevel.MEMORY_AND_DISK)


OUTCOME = "_outcome"

_ESCAPES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;")]


def _escape(c: Column) -> Column:
    for a, b in _ESCAPES:
        c = F.replace(c, F.lit(a), F.lit(b))
    return c


def _write_documents(out_dir: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        filesystem, base = pafs.FileSystem.from_uri(out_dir)
        for pdf in batches:
            sizes = []
            for folder, db, name, body in zip(pdf["folder"], pdf["db"], pdf["file_name"], pdf["body"]):
                parent = f"{base.rstrip('/')}/{folder}/{db}"
                filesystem.create_dir(parent, recursive=True)
                data = body.encode("utf-8")
                with filesystem.open_output_stream(f"{parent}/{name}") as f:
                    f.write(data)
                sizes.append(len(data))
            yield pd.DataFrame({"request_id": pdf["request_id"], "file_name": pdf["file_name"],
                                "bytes": pd.Series(sizes, dtype="int64")})
    return write


def report_request_batch(requests: DataFrame, containers: DataFrame, snapshots: DataFrame,
                         deltas: DataFrame, samples: DataFrame, instances: DataFrame,
                         out_dir: str, advisor_tasks: DataFrame | None = None) -> DataFrame:
    """Run every request; one row per request with its status and the number
    of documents written (0 unless it resolved).

    The resolved requests (a few rows per request) feed every report kind,
    so they are materialized once with a reliable checkpoint.
    """
    windows = cut_lineage(wl.resolve_requests(requests, containers, snapshots))
    act = cut_lineage(wl.activity_requests(requests, containers))
    deltas, samples = _needed_rows(windows, act, deltas, samples)
    manifest = wl.report_manifest(windows, act, instances)
    reqs = requests.select("request_id", "kind", "db", "fmt")
    docs = manifest.join(reqs, "request_id")
    lines, headers = report_contents(windows, act, deltas, samples, instances, advisor_tasks)
    header_of = F.create_map(*[x for k, cols in headers.items()
                               for x in (F.lit(k), F.array(*[F.lit(c) for c in cols]))])
    doc_key = F.when((F.col("kind") == "ASH") & (F.col("inst_label") == "ALL"), F.lit("ASH/global")).otherwise(F.col("kind"))
    html = (F.col("fmt").isNull() | (F.lower("fmt") == "html")) & (F.col("kind") != "ADDM")
    joined = docs.join(
        lines.withColumnRenamed("kind", "content_kind"),
        (docs.request_id == lines.request_id)
        & (lines.doc_label.isNull() | (lines.doc_label == docs.inst_label)),
        "left",
    ).select(docs["*"], "cells", "sort_key")
    cell_row = F.concat(F.lit("<tr><td>"), F.array_join(F.transform("cells", _escape), "</td><td>"),
                        F.lit("</td></tr>"))
    body_line = F.when(html, cell_row).otherwise(F.array_join("cells", " | "))
    grouped = joined.groupBy("request_id", "folder", "file_name", "inst_label", "kind", "db", "fmt").agg(
        F.array_sort(F.collect_list(F.when(F.col("cells").isNotNull(), F.struct("sort_key", body_line.alias("l"))))).alias("ls"),
    )
    grouped = grouped.withColumn("header_cells", header_of[doc_key])
    title = F.concat_ws(" ", F.col("kind"), F.col("db"), F.col("file_name"))
    text_body = F.concat_ws("\n", title, F.array_join("header_cells", " | "),
                            F.array_join(F.transform("ls", lambda x: x["l"]), "\n"))
    head_cells = F.concat(F.lit("<tr><th>"), F.array_join(F.transform("header_cells", _escape),
                                                         "</th><th>"), F.lit("</th></tr>"))
    html_body = F.concat(
        F.lit("<html><head><title>"), _escape(title), F.lit("</title></head><body><h1>"), _escape(title),
        F.lit("</h1><table>"), head_cells, F.array_join(F.transform("ls", lambda x: x["l"]), ""),
        F.lit("</table></body></html>\n"),
    )
    body = F.when(html, html_body).otherwise(F.concat(text_body, F.lit("\n")))
    documents = grouped.select("request_id", "folder", "db", "file_name", body.alias("body"))
    written = documents.mapInPandas(
        _write_documents(out_dir), "request_id long, file_name string, bytes long"
    ).groupBy("request_id").agg(F.count(F.lit(1)).alias("documents"))
    status = windows.groupBy("request_id").agg(
        F.min(F.struct(F.col("status") == "ok", F.col("period"), F.col("status"))).alias("s")
    ).select("request_id", F.col("s.status").alias("status")).unionByName(
        act.select("request_id", "status")
    )
    outcome = requests.select("request_id", "kind").join(status, "request_id", "left").join(
        written, "request_id", "left"
    ).select(
        "request_id", "kind", "status",
        F.when(F.col("status") == "ok", F.coalesce(F.col("documents"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias("documents"),
    )
    # Run now: documents are written while the outcome table is, then the
    # kept inputs are released and the outcome is read back.
    target = f"{out_dir.rstrip('/')}/{OUTCOME}"
    outcome.write.mode("overwrite").parquet(target)
    deltas.unpersist()
    samples.unpersist()
    return requests.sparkSession.read.parquet(target)
