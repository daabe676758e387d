"""Reference implementations of the queries in plain DuckDB SQL, over the same tables.

The statements favour readability over scalability and assume the queries' default parameters.
The tests compare each query's output with that of its reference SQL.
"""

from importlib.resources import files


def load_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
