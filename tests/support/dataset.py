"""Load the input tables as plain Python objects for brute-force reference implementations of the queries."""

from collections import defaultdict
from functools import cache
from types import SimpleNamespace

import duckdb
import pyarrow.parquet as pq

from tideline.queries import sql
from tideline.sources.tables import SCHEMAS


class Dataset:
    def __init__(self, data_dir, plane):
        self._folder, self._plane = data_dir, plane
        self._database = duckdb.connect()
        for name in SCHEMAS:
            self._database.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)

    @cache
    def __getitem__(self, name):
        """Return a table's rows sorted by its first column.

        Rows with a geometry column also get ``stored`` (the original geometry) and ``shape`` (the repaired geometry).
        """
        table = pq.read_table(f"{self._folder}/{name}.parquet")
        rows = [
            SimpleNamespace(**row)
            for row in table.sort_by(table.column_names[0]).to_pylist()
        ]
        for row in rows if "geometry" in table.column_names else ():
            row.stored = self._plane.read(row.geometry)
            row.shape = row.stored.repaired
        return rows

    def listed(self, list_name):
        return {
            row.item: row.patch_code
            for row in self["study_lists"]
            if row.list_name == list_name
        }

    def union(self, rows):
        return self._plane.union(row.shape for row in rows)

    def select(self, query):
        """Run a DuckDB query that may reference the shared CTEs and return the result as an Arrow table."""
        return self._database.sql(sql.with_shared_ctes(query)).to_arrow_table()


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def mean(values):
    values = list(values)
    return sum(values) / len(values) if values else None
