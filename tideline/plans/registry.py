"""Build the catalog of significant areas from a registry's website.

Manifests list the registry's record pages, the pages link to GeoJSON documents, and the documents
contain the areas. The jobs read a table of HTTP responses populated by :func:`crawl` or any other crawler.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.functions import boxes, names
from tideline.functions import geometry as geo
from tideline.operators.tables import join_null_safe, keep_latest
from tideline.runtime import (
    broadcast_if_small,
    checkpoint,
    checkpoint_all,
    prefilter_by_keys,
    run_concurrently,
    with_columns_evaluated_once,
)
from tideline.sinks.tables import load, publish, save, upsert
from tideline.sinks.vector import write_shapefiles
from tideline.sources import geojson, manifests, web

DOCUMENT_SUFFIX = "geojson"
DOCUMENT_BUCKETS = 16

# Headers of the required manifest columns, and the manifest file encoding.
_MANIFEST_COLUMNS = {"url": "CHM Url", "title": "Title"}
_MANIFEST_ENCODING = "ISO-8859-1"


def read_manifest_pages(manifest_files: DataFrame) -> DataFrame:
    """Return the ``url``, ``title`` and sortable ``position`` of every manifest row that has a URL."""
    rows = manifests.read_columns(manifest_files, _MANIFEST_COLUMNS, _MANIFEST_ENCODING)
    pages = rows.select(
        F.trim("url").alias("url"),
        "title",
        F.struct("file_path", "row_no").alias("position"),
    )
    return pages.filter(F.col("url") != "")


def extract_document_links(pages: DataFrame, host: str) -> DataFrame:
    """Extract document links (``page_url``, ``link_no``, ``url``, ``file_name``) from pages with ``url`` and ``body``."""
    links = web.extract_links(
        pages.withColumnRenamed("url", "page_url"), DOCUMENT_SUFFIX
    )
    url = F.concat(F.lit(host), "href")
    return links.withColumns({"url": url, "file_name": names.base_name(url)}).drop(
        "href"
    )


def crawl(manifest_files: DataFrame, host: str, connections: int = 8) -> DataFrame:
    """Download the manifest pages and their linked documents, and return the responses."""
    pages = web.download(read_manifest_pages(manifest_files), connections)
    return pages.unionByName(
        web.download(
            extract_document_links(web.get_latest_bodies(pages), host), connections
        )
    )


def page_fetch_report(manifest_files: DataFrame, responses: DataFrame) -> DataFrame:
    """Report the manifest entry count, fetch attempt count and fetch outcome for each listed page."""
    pages_by_url = read_manifest_pages(manifest_files).groupBy("url")
    listed_pages = pages_by_url.agg(
        F.min_by("title", "position").alias("title"),
        F.count("*").cast("int").alias("n_listed"),
    )
    attempt_order = F.struct(*web.ATTEMPT_ORDER_COLUMNS)
    is_success = F.col("status") == web.HTTP_OK
    attempt_stats = (
        responses.select(
            "url", *web.ATTEMPT_ORDER_COLUMNS, "status", _body_length().alias("n_bytes")
        )
        .distinct()
        .groupBy("url")
        .agg(
            F.count("*").cast("int").alias("n_attempts"),
            F.max_by("status", attempt_order).alias("last_status"),
            F.bool_or(is_success).alias("ok"),
            F.max_by("n_bytes", F.when(is_success, attempt_order)).alias("n_bytes"),
        )
    )
    return listed_pages.join(attempt_stats, "url", "left").fillna(
        {"n_attempts": 0, "ok": False}
    )


def ingest_catalog(
    manifest_files: DataFrame, responses: DataFrame, host: str, output: str
) -> DataFrame:
    """Resolve documents from the manifests, then publish and export their features as ``significant_areas``.

    Valid JSON documents are saved to the ``documents`` table, deduplicated by base name keeping the last
    one listed. Failures are recorded in ``failures`` and do not abort the job. Returns the features
    with their list of properties.
    """
    spark = responses.sparkSession
    pages, response_ids = checkpoint_all(
        _join_page_responses(manifest_files, responses), _latest_response_ids(responses)
    )
    linked_documents = checkpoint(
        _with_document_errors(
            checkpoint(_resolve_linked_documents(pages, response_ids, host)), responses
        )
    )
    documents = save(
        _deduplicate_by_file_name(linked_documents, responses), f"{output}/documents"
    )
    exploded = checkpoint(
        geojson.explode_features(geojson.parse_documents(documents), keep_empty=True)
    )
    features = exploded.filter(F.col("feature_no").isNotNull()).drop("verdict")
    failures = (
        pages.select(
            "url", F.when(F.col("body").isNull(), "not_fetched").alias("problem")
        )
        .union(linked_documents.select("url", "problem"))
        .union(exploded.select("url", F.nullif("verdict", F.lit("ok"))))
        .filter(F.col("problem").isNotNull())
    )
    pivoted = geojson.pivot_properties(features, geojson.describe_properties(features))
    polygons = pivoted.filter(_is_polygonal()).withColumn(
        "geometry", geo.repair("geometry")
    )
    run_concurrently(
        spark,
        lambda: publish(pivoted, "significant_areas", output),
        lambda: write_shapefiles(
            polygons, f"{output}/shapefiles", order=["file_name", "feature_no"]
        ),
        lambda: save(failures, f"{output}/failures"),
    )
    return features


def _join_page_responses(manifest_files: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each listed page with its last manifest ``position`` and, if fetched, its ``body``."""
    listed_pages = (
        read_manifest_pages(manifest_files)
        .groupBy("url")
        .agg(F.max("position").alias("position"))
    )
    page_responses = join_null_safe(responses, listed_pages, ["url"], "left_semi")
    return listed_pages.join(web.get_latest_bodies(page_responses), "url", "left")


def _latest_response_ids(responses: DataFrame) -> DataFrame:
    """Return the latest successful ``response_id`` for each document ``url``, without reading bodies."""
    ok_responses = _filter_document_responses(responses).filter(
        F.col("status") == web.HTTP_OK
    )
    return keep_latest(
        ok_responses.select("url", *web.ATTEMPT_ORDER_COLUMNS),
        ["url"],
        web.ATTEMPT_ORDER_COLUMNS,
    )


def _resolve_linked_documents(
    pages: DataFrame, response_ids: DataFrame, host: str
) -> DataFrame:
    """Return each linked document with the ``position`` of its last link and, if fetched, its ``response_id``."""
    last_link = F.max(F.struct("position", "link_no")).alias("position")
    links = (
        extract_document_links(pages, host).groupBy("url", "file_name").agg(last_link)
    )
    return links.join(response_ids, "url", "left")


def _with_document_errors(
    linked_documents: DataFrame, responses: DataFrame
) -> DataFrame:
    """Add the ``problem`` column. Bodies are prefiltered by response ID and validated without being shuffled."""
    join_keys = ["url", "response_id"]
    bodies = prefilter_by_keys(
        _filter_document_responses(responses), linked_documents.select("response_id")
    )
    validated = with_columns_evaluated_once(
        bodies, is_json=geojson.is_json().eqNullSafe(True)
    )
    malformed = (
        validated.filter(~F.col("is_json")).select(*join_keys, "is_json").distinct()
    )
    error_reason = F.when(F.col("response_id").isNull(), "not_fetched").when(
        ~F.col("is_json"), "bad_json"
    )
    return linked_documents.join(malformed, join_keys, "left").withColumn(
        "problem", error_reason
    )


def _deduplicate_by_file_name(
    linked_documents: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the last valid ``url`` and ``body`` per ``file_name``. The join and ``dropDuplicates`` use the same keys."""
    join_keys = ["url", "response_id"]
    valid_documents = linked_documents.filter(F.col("problem").isNull())
    latest_documents = checkpoint(
        keep_latest(valid_documents, ["file_name"], ["position"]).select(
            *join_keys, "file_name"
        )
    )
    bodies = (
        _filter_document_responses(responses)
        .select(*join_keys, "body")
        .join(broadcast_if_small(latest_documents), join_keys)
    )
    return bodies.dropDuplicates(join_keys).select("file_name", "url", "body")


def summarize_features(features: DataFrame) -> DataFrame:
    """Return each catalog feature's source, ``name``, ``geometry_type`` and repaired polygon ``area``."""
    return features.select(
        "file_name",
        "feature_no",
        "url",
        F.try_element_at(geojson.property_values(), F.lit("name")).alias("name"),
        "geometry_type",
        geo.area_or_zero(F.when(_is_polygonal(), geo.repaired_area("geometry"))).alias(
            "area"
        ),
    )


def validate_documents(responses: DataFrame, output: str) -> DataFrame:
    """Return each document's ``verdict``, with counts and bounds if valid. Save invalid documents to ``quarantine``."""
    documents = _filter_document_responses(responses)
    bodies = (
        documents.select("url")
        .distinct()
        .join(web.get_latest_bodies(documents), "url", "left")
    )
    parsed = geojson.parse_documents(bodies)
    is_valid = F.col("verdict") == "ok"
    validated = checkpoint(parsed.withColumn("body", F.when(~is_valid, F.col("body"))))
    save(validated.filter(~is_valid).drop("features"), f"{output}/quarantine")
    counts = {
        "n_features": F.count("feature_no"),
        "n_polygonal": F.count_if(_is_polygonal()),
        "n_no_geometry": F.count("feature_no") - F.count("geometry_type"),
    }
    return (
        with_columns_evaluated_once(
            geojson.explode_features(validated, keep_empty=True),
            box=geo.shape_stats("geometry").box,
        )
        .groupBy("url", "verdict")
        .agg(
            *[
                F.when(is_valid, count.cast("int")).alias(name)
                for name, count in counts.items()
            ],
            boxes.envelope_agg(F.col("box")).alias("box"),
        )
        .select("url", "verdict", *counts, "box.*")
    )


def extract_latest_features(responses: DataFrame) -> DataFrame:
    """Extract features from the latest body of every document, whether or not a page links to it."""
    parsed = geojson.parse_documents(
        web.get_latest_bodies(_filter_document_responses(responses))
    )
    return geojson.explode_features(parsed.drop("verdict"))


def union_documents(responses: DataFrame, output: str) -> DataFrame:
    """Save all documents' features to ``features`` with a merged property schema, and return column statistics."""
    features = checkpoint(extract_latest_features(responses))
    property_stats = checkpoint(geojson.describe_properties(features))
    n_features = save(
        geojson.pivot_properties(features, property_stats), f"{output}/features"
    ).count()
    return property_stats.select(
        "column_name",
        "spellings",
        "n_filled",
        (n_features - F.col("n_filled")).alias("n_null"),
        "merged_type",
    )


def upsert_documents(
    responses: DataFrame, path: str, n_buckets: int = DOCUMENT_BUCKETS
) -> None:
    """Upsert crawl responses into the document store.

    Status 200 inserts or updates a document, 404 and 410 delete it, and other failures are ignored.
    The ``bodies`` table is append-only and stores each body once, keyed by checksum. Only the narrow
    ``pointers`` table is updated. It has ``n_buckets`` partitions, and that number must not change for a given
    path. A deleted document leaves a tombstone, so replaying an old crawl cannot restore it.
    """
    status = F.col("status")
    join_keys = ["url", "response_id"]
    change_events = _filter_document_responses(responses).filter(
        status.isin(web.HTTP_OK, *web.HTTP_NOT_FOUND_STATUSES)
    )
    change_events = change_events.withColumn(
        "body", F.when(status == web.HTTP_OK, F.coalesce("body", F.lit(b"")))
    )
    metadata_columns = [
        F.length("body").cast("long").alias("n_bytes"),
        F.sha2("body", 256).alias("sha256"),
    ]
    latest_changes = checkpoint(
        keep_latest(
            change_events.select("url", *web.ATTEMPT_ORDER_COLUMNS, *metadata_columns),
            ["url"],
            web.ATTEMPT_ORDER_COLUMNS,
        )
    )
    unmatched_changes = latest_changes.join(
        load(responses.sparkSession, f"{path}/bodies", "sha256 string"),
        "sha256",
        "left_anti",
    )
    new_body_keys = checkpoint(
        unmatched_changes.filter(F.col("sha256").isNotNull())
        .select(*join_keys, "sha256")
        .dropDuplicates(["sha256"])
    )
    # Write bodies first so that an interrupted job never leaves a dangling pointer.
    bodies = change_events.join(
        broadcast_if_small(new_body_keys), join_keys
    ).dropDuplicates(join_keys)
    bodies.select("sha256", "body").write.mode("append").parquet(f"{path}/bodies")
    bucketed = latest_changes.withColumn(
        "bucket", F.pmod(F.xxhash64("url"), F.lit(n_buckets))
    )
    upsert(bucketed, f"{path}/pointers", ["url"], web.ATTEMPT_ORDER_COLUMNS, ["bucket"])


def read_current_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``url``, ``response_id`` and ``body`` of every active document stored by :func:`upsert_documents`."""
    bodies = load(spark, f"{path}/bodies", "sha256 string, body binary")
    return (
        _read_active_pointers(spark, path)
        .join(bodies, "sha256")
        .select("url", "response_id", "body")
    )


def _read_active_pointers(spark: SparkSession, path: str) -> DataFrame:
    pointers = load(
        spark,
        f"{path}/pointers",
        "url string, response_id long, n_bytes long, sha256 string",
    )
    return pointers.filter(F.col("sha256").isNotNull())


def refresh_documents(
    responses: DataFrame, path: str, n_buckets: int = DOCUMENT_BUCKETS
) -> DataFrame:
    """Run :func:`upsert_documents` and report each document as added, removed, changed or unchanged."""
    before = checkpoint(
        _read_active_pointers(responses.sparkSession, path).select(
            "url", F.col("sha256").alias("old_sha256")
        )
    )
    upsert_documents(responses, path, n_buckets)
    old_checksum = F.col("old_sha256")
    new_checksum = F.col("sha256")
    change_type = (
        F.when(old_checksum.isNull(), "added")
        .when(new_checksum.isNull(), "removed")
        .when(old_checksum != new_checksum, "changed")
        .otherwise("unchanged")
    )
    after = _read_active_pointers(responses.sparkSession, path)
    return before.join(after, "url", "full").select(
        "url", change_type.alias("change"), "response_id", "n_bytes"
    )


def _filter_document_responses(responses: DataFrame) -> DataFrame:
    return responses.filter(F.col("url").endswith(DOCUMENT_SUFFIX))


def _is_polygonal() -> Column:
    return F.col("geometry_type").isin(*geojson.POLYGON_TYPES)


def _body_length() -> Column:
    return F.coalesce(F.length("body"), F.lit(0)).cast("long")
