"""TOML configuration for sources and databases. ``${NAME}`` in a value expands to that environment variable."""

import os
import pkgutil
import re
import tomllib
from typing import Any

from pyspark.sql import SparkSession

from tillstar.sources.catalog import Catalog
from tillstar.sources.database import Database
from tillstar.sources.extraction import Sources
from tillstar.sources.http_client import HttpClient
from tillstar.sources.locations import Location
from tillstar.sources.store_service import StoreService


def resolve_location(spark: SparkSession, path: str) -> Location | Sources:
    """Return a folder path unchanged, or load ``[database]``, ``[catalog]`` or ``[sources]`` from a ``.toml`` file."""
    if not path.endswith(".toml"):
        return path
    with open(path, "rb") as file:
        settings = _expand_env_vars(tomllib.load(file))
    match settings:
        case {"database": database}:
            return Database(spark, **database)
        case {"catalog": catalog}:
            return Catalog(spark, **catalog)
        case {"sources": sources}:
            return _build_sources(spark, **sources)
    raise ValueError(f"{path} has no [database], [catalog] or [sources] table.")


def _build_sources(
    spark: SparkSession,
    database: dict | None = None,
    store_service: dict | None = None,
    **kwargs,
) -> Sources:
    if store_service:
        client = HttpClient(**store_service.get("client", {}))
        kwargs["store_service"] = StoreService(**store_service | {"client": client})
    if "card_pdf_decoder" in kwargs:
        kwargs["card_pdf_decoder"] = pkgutil.resolve_name(kwargs["card_pdf_decoder"])
    return Sources(database=Database(spark, **database) if database else None, **kwargs)


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {
            key: _expand_env_vars(nested_value) for key, nested_value in value.items()
        }
    return (
        re.sub(r"\$\{(\w+)\}", _get_env_var, value) if isinstance(value, str) else value
    )


def _get_env_var(placeholder: re.Match) -> str:
    if placeholder[1] not in os.environ:
        raise ValueError(f"The environment variable {placeholder[1]} is not set.")
    return os.environ[placeholder[1]]
