"""Entry points: each runs one job on the tables in ``data_dir`` and returns its result.

Jobs that write data take an ``output`` folder, which defaults to a new folder in the shared scratch
space. The ``sql`` folder contains DuckDB SQL reference queries for many of the jobs, used by the tests.
"""
