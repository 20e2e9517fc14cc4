"""Read and write OGC GeoPackage files: SQLite databases with metadata tables that describe their layers."""

from __future__ import annotations

import sqlite3
import struct
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from pathlib import Path

from tideline.formats.common import WGS84, merge_bounding_boxes

_SRS_ID = 4326
_LEAST_KEY, _GREATEST_KEY = -(2**63), 2**63 - 1
_LITTLE_ENDIAN_FLAG = 0b00001
_EMPTY_FLAG = 0b10000

# Size of the envelope that follows a geometry's 8-byte header, indexed by the envelope code in the header flags.
_ENVELOPE_BYTES = (0, 32, 48, 48, 64)

# File identifiers and metadata tables that the standard requires for a GeoPackage containing features.
_METADATA_SQL = """
PRAGMA application_id = 0x47504B47;
PRAGMA user_version = 10300;
CREATE TABLE gpkg_spatial_ref_sys (
    srs_name TEXT NOT NULL, srs_id INTEGER PRIMARY KEY, organization TEXT NOT NULL,
    organization_coordsys_id INTEGER NOT NULL, definition TEXT NOT NULL, description TEXT);
CREATE TABLE gpkg_contents (
    table_name TEXT NOT NULL PRIMARY KEY, data_type TEXT NOT NULL, identifier TEXT UNIQUE,
    description TEXT DEFAULT '', last_change DATETIME NOT NULL DEFAULT (strftime('%Y-%m-%dT%H:%M:%fZ','now')),
    min_x DOUBLE, min_y DOUBLE, max_x DOUBLE, max_y DOUBLE, srs_id INTEGER REFERENCES gpkg_spatial_ref_sys(srs_id));
CREATE TABLE gpkg_geometry_columns (
    table_name TEXT NOT NULL UNIQUE REFERENCES gpkg_contents(table_name), column_name TEXT NOT NULL,
    geometry_type_name TEXT NOT NULL, srs_id INTEGER NOT NULL REFERENCES gpkg_spatial_ref_sys(srs_id),
    z TINYINT NOT NULL, m TINYINT NOT NULL, PRIMARY KEY (table_name, column_name));
INSERT INTO gpkg_spatial_ref_sys VALUES
    ('Undefined Cartesian', -1, 'NONE', -1, 'undefined', NULL),
    ('Undefined geographic', 0, 'NONE', 0, 'undefined', NULL);
"""

_FEATURE_TABLES_QUERY = """
SELECT table_name, column_name FROM gpkg_contents JOIN gpkg_geometry_columns USING (table_name)
WHERE data_type = 'features'
"""


def read_features(content: bytes) -> list[tuple]:
    """Return all features as (table, key, position, attributes, WKB). Raises ``ValueError`` for a corrupt file."""
    if len(content) < 100 or not content.startswith(b"SQLite format 3\0"):
        raise ValueError("not a GeoPackage")
    page_size, n_pages = struct.unpack_from(">H10xI", content, 16)
    if len(content) < (65536 if page_size == 1 else page_size) * n_pages:
        raise ValueError("shorter than its header declares")
    with _open_database(":memory:") as conn:
        # A deserialized database cannot be opened in WAL mode, so reset header bytes 18 and 19, which may enable it.
        conn.deserialize(content[:18] + b"\1\1" + content[20:])
        tables = conn.execute(_FEATURE_TABLES_QUERY).fetchall()
        return [
            feature
            for table, geometry_column in tables
            for feature in _iter_features(conn, table, geometry_column)
        ]


def key_ranges(path: str, size: int) -> list[tuple]:
    """Split a file on disk into ranges of up to ``size`` features.

    Each range is (table, geometry column, first key, last key, first position).
    """
    ranges = []
    with _open_database(_read_only_uri(path)) as conn:
        for table, geometry_column in conn.execute(_FEATURE_TABLES_QUERY).fetchall():
            table_ranges = conn.execute(
                f"""SELECT min(key), max(key), min(position)
                    FROM (SELECT _rowid_ AS key, row_number() OVER (ORDER BY _rowid_) - 1 AS position
                          FROM {_quote_identifier(table)})
                    GROUP BY position / ?""",
                [size],
            )
            ranges += [(table, geometry_column, *bounds) for bounds in table_ranges]
    return ranges


def read_range(path: str, *key_range: str | int) -> list[tuple]:
    """Read the features in one range from :func:`key_ranges`, in the same format as :func:`read_features`."""
    with _open_database(_read_only_uri(path)) as conn:
        return list(_iter_features(conn, *key_range))


def _read_only_uri(path: str) -> str:
    return f"{Path(path).absolute().as_uri()}?mode=ro&immutable=1"


@contextmanager
def _open_database(location: str) -> Iterator[sqlite3.Connection]:
    try:
        with closing(sqlite3.connect(location, uri=True)) as conn:
            yield conn
    except (sqlite3.Error, LookupError, TypeError) as error:
        raise ValueError(f"unreadable GeoPackage: {error}") from error


def _iter_features(
    conn: sqlite3.Connection,
    table: str,
    geometry_column: str,
    first_key: int = _LEAST_KEY,
    last_key: int = _GREATEST_KEY,
    first_position: int = 0,
) -> Iterator[tuple]:
    query = f"SELECT _rowid_, * FROM {_quote_identifier(table)} WHERE _rowid_ BETWEEN ? AND ? ORDER BY 1"
    cursor = conn.execute(query, [first_key, last_key])
    key_column, *column_names = [column[0].lower() for column in cursor.description]
    for position, (key, *values) in enumerate(cursor, first_position):
        fields = dict(zip(column_names, values))
        fields.pop(key_column, None)
        blob = fields.pop(geometry_column.lower())
        wkb = blob[8 + _ENVELOPE_BYTES[blob[3] >> 1 & 7] :] if blob else None
        yield table, key, position, {
            name: _as_text(value) for name, value in fields.items()
        }, wkb


def _as_text(value: object) -> str | None:
    if isinstance(value, bytes):
        return value.hex()
    return None if value is None else str(value)


def write_file(table: str, columns: Mapping[str, str], rows: Sequence[tuple]) -> bytes:
    """Serialize rows as a GeoPackage with a single feature table.

    Each row holds the values of ``columns``, followed by the WKB geometry and its bounding box.
    ``columns`` maps column names to SQLite types. One of them may be an ``INTEGER PRIMARY KEY``.
    """
    column_definitions = [
        f"{_quote_identifier(name)} {sql_type}" for name, sql_type in columns.items()
    ]
    if not any(sql_type.endswith("PRIMARY KEY") for sql_type in columns.values()):
        column_definitions.insert(0, "gpkg_id INTEGER PRIMARY KEY")
    extent = merge_bounding_boxes([row[-1] for row in rows]) or [None] * 4
    column_list = ", ".join([*map(_quote_identifier, columns), "geom"])
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.executescript(_METADATA_SQL)
        conn.execute(
            f"CREATE TABLE {_quote_identifier(table)} ({', '.join(column_definitions)}, geom GEOMETRY)"
        )
        with conn:
            _insert_rows(
                conn,
                "gpkg_spatial_ref_sys",
                [("WGS 84", _SRS_ID, "EPSG", _SRS_ID, WGS84, None)],
            )
            _insert_rows(
                conn,
                "gpkg_contents (table_name, data_type, identifier, min_x, min_y, max_x, max_y, srs_id)",
                [(table, "features", table, *extent, _SRS_ID)],
            )
            _insert_rows(
                conn,
                "gpkg_geometry_columns",
                [(table, "geom", "GEOMETRY", _SRS_ID, 0, 0)],
            )
            _insert_rows(
                conn,
                f"{_quote_identifier(table)} ({column_list})",
                [(*row[:-2], _encode_geometry_blob(*row[-2:])) for row in rows],
            )
        return conn.serialize()


def _insert_rows(conn: sqlite3.Connection, target: str, rows: list[tuple]) -> None:
    conn.executemany(
        f"INSERT INTO {target} VALUES ({', '.join('?' * len(rows[0]))})", rows
    )


def _encode_geometry_blob(wkb: bytes | None, bbox: dict | None) -> bytes | None:
    flags = _LITTLE_ENDIAN_FLAG | (0 if bbox else _EMPTY_FLAG)
    return (
        None if wkb is None else struct.pack("<2sBBi", b"GP", 0, flags, _SRS_ID) + wkb
    )


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'
