"""Queries that build the significant-area catalog from registry manifests, pages and GeoJSON documents."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.plans import registry
from tideline.runtime import new_scratch_path
from tideline.sources import geojson, web
from tideline.sources.tables import Tables

HOST = "https://registry.example"


def area_catalog_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    host: str = HOST,
    live: bool = False,
) -> DataFrame:
    """Build and publish the merged layer of significant areas, from captured responses or a live crawl."""
    tables = Tables(spark, data_dir)
    responses = (
        registry.crawl(_record_manifest_files(tables), host)
        if live
        else tables["web_responses"]
    )
    features = registry.ingest_catalog(
        _record_manifest_files(tables),
        responses,
        host,
        output or new_scratch_path(spark),
    )
    return registry.summarize_features(features)


def record_manifest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the URL and title of each row in the record manifests."""
    return registry.read_manifest_pages(
        _record_manifest_files(Tables(spark, data_dir))
    ).select("position.*", "url", "title")


def record_page_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fetch status of each page in the manifests."""
    tables = Tables(spark, data_dir)
    return registry.page_fetch_report(
        _record_manifest_files(tables), tables["web_responses"]
    )


def geojson_link_extract(
    spark: SparkSession, data_dir: str, host: str = HOST
) -> DataFrame:
    """Extract the GeoJSON download links from all record pages."""
    pages = Tables(spark, data_dir)["web_responses"].filter(
        F.col("url").startswith(f"{host}/record")
    )
    return registry.extract_document_links(web.get_latest_bodies(pages), host)


def geojson_document_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate all GeoJSON documents, summarise the valid ones and quarantine the rest."""
    return registry.validate_documents(
        Tables(spark, data_dir)["web_responses"], output or new_scratch_path(spark)
    )


def geojson_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract features from all readable GeoJSON documents, with geometry as WKB and properties as JSON."""
    features = registry.extract_latest_features(
        Tables(spark, data_dir)["web_responses"]
    )
    return features.withColumn("properties", F.to_json(geojson.property_values()))


def geojson_property_union(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Union documents whose properties differ in name, case and type, and describe the merged schema."""
    return registry.union_documents(
        Tables(spark, data_dir)["web_responses"], output or new_scratch_path(spark)
    )


def area_document_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    since: datetime = datetime(2024, 1, 1, tzinfo=UTC),
) -> DataFrame:
    """Load the documents fetched before ``since``, upsert the newer responses, and report the changes."""
    responses = Tables(spark, data_dir)["web_responses"]
    path = f"{output or new_scratch_path(spark)}/documents"
    registry.upsert_documents(responses.filter(F.col("fetched_at") < since), path)
    return registry.refresh_documents(
        responses.filter(F.col("fetched_at") >= since), path
    )


def _record_manifest_files(tables: Tables) -> DataFrame:
    return tables["source_files"].filter(
        F.col("file_path").like("/manifests/records/%.csv")
    )
