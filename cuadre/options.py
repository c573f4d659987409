"""Parse job options from TOML values and convert them to the types in the job's signature."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import is_dataclass
from decimal import Decimal
from pathlib import Path
from types import UnionType
from typing import Any, get_args, get_origin, get_type_hints


def parse_option(text: str, target_type: Any) -> Any:
    """Parse a TOML value or an ``@file`` reference as ``target_type``.

    Examples: ``2026-01-15``, ``[2025, 2026]``, ``{base_rate = 300}``, ``@rules.toml``.
    """
    if target_type in (str, str | None):
        return text
    if text.startswith("@"):
        document = Path(text[1:]).read_text(encoding="utf-8")
        return _convert(tomllib.loads(document, parse_float=Decimal), target_type)
    return _convert(
        tomllib.loads(f"value = {text}", parse_float=Decimal)["value"], target_type
    )


def _convert(value: Any, target_type: Any) -> Any:
    origin = get_origin(target_type)
    type_args = get_args(target_type)
    if origin is UnionType:
        return _convert(value, type_args[0])
    if is_dataclass(target_type) and isinstance(value, dict):
        fields = get_type_hints(target_type)
        if unknown := sorted(value.keys() - fields.keys()):
            raise ValueError(
                f"{target_type.__name__} has no setting {', '.join(unknown)}"
            )
        return target_type(
            **{name: _convert(item, fields[name]) for name, item in value.items()}
        )
    if origin is Mapping and isinstance(value, dict):
        return {name: _convert(item, type_args[1]) for name, item in value.items()}
    if origin in (tuple, Sequence) and isinstance(value, list):
        return tuple(_convert(item, type_args[0]) for item in value)
    if target_type is range and isinstance(value, list):
        return range(*value)
    if target_type in (float, Decimal) and isinstance(value, int | Decimal):
        return target_type(value)
    if type(value) is target_type:
        return value
    raise ValueError(f"{value!r} is not a {target_type.__name__}")
