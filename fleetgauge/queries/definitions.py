"""Reference DuckDB SQL definitions that the tests use to verify each query's results.

``sql/<query>.sql`` defines the query of that name. ``sql/parts/`` contains shared SQL fragments.
A ``${name}`` placeholder expands to the contents of the file of that name in either folder.
"""

from importlib.resources import files
from string import Template

_SQL_FOLDER = files(__package__) / "sql"


def load_definitions() -> dict[str, str]:
    """Return the rendered SQL definitions, keyed by query name."""
    names = sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_FOLDER.iterdir()
        if file.name.endswith(".sql")
    )
    return {name: _render_template(name) for name in names}


def _render_template(name: str) -> str:
    file = _SQL_FOLDER / f"{name}.sql"
    template = Template(
        (file if file.is_file() else _SQL_FOLDER / "parts" / f"{name}.sql").read_text(
            encoding="utf-8"
        )
    )
    return template.substitute(
        {
            placeholder: _render_template(placeholder)
            for placeholder in template.get_identifiers()
        }
    )
