"""What the jobs return, stated a second time in DuckDB SQL so that tests can compare the two.

``<job>.sql`` reads the input tables under their own names. A first line such as ``-- uses: figures``
brings in the definitions of those names from the ``shared`` folder.
"""

from __future__ import annotations

from importlib import resources
from importlib.resources.abc import Traversable

_USES_DIRECTIVE = "-- uses:"


def load_statements() -> dict[str, str]:
    """The complete statement of each job that has one, by the job's name."""
    files = sorted(
        (
            file
            for file in resources.files(__name__).iterdir()
            if file.name.endswith(".sql")
        ),
        key=str,
    )
    return {file.name.removesuffix(".sql"): _inline_ctes(file) for file in files}


def _inline_ctes(file: Traversable) -> str:
    text = file.read_text(encoding="utf-8")
    header, _, body = text.partition("\n")
    if not header.startswith(_USES_DIRECTIVE):
        return text
    shared = resources.files(__name__) / "shared"
    names = [name.strip() for name in header.removeprefix(_USES_DIRECTIVE).split(",")]
    definitions = ",\n".join(
        f"{name} AS (\n{_inline_ctes(shared / f'{name}.sql')})" for name in names
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{body})\n"
