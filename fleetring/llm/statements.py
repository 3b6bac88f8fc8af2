"""Reference DuckDB SQL for the corpus plans that can be expressed in SQL. Tests compare the results of both."""

from importlib.resources import files


def load_sql(name: str) -> str:
    return files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
