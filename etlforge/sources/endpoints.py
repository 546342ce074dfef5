"""Endpoints: where a job reads from and writes to.

An endpoint is a plain dict.  Three kinds come from submitted job
specifications, and two more address data directly:

* ``{"type": "s3", access_key, secret_key, bucket, path}``
* ``{"type": "s3_compatible", ..., endpoint_url}`` (path-style addressing)
* ``{"type": "postgresql", host, port, database, table, user, password}``
* ``{"type": "parquet", path}``: any Hadoop path or URI
* ``{"type": "jdbc", url, table, [user], [password], [driver]}``

Every kind accepts ``options``: extra reader and writer options, for example
``partitionColumn``/``lowerBound``/``upperBound``/``numPartitions`` for a
parallel database read, or Hadoop file-system settings for one read only.
With ``"versioned": true`` an object store or path keeps every version
written to it and shows readers the newest complete one.  With
``"matching_only": true`` a database on the right of a join sends only the
rows that the join needs.

Credentials are applied per read and per write, never to the session, so
keys given for one endpoint cannot leak into another.  A credential written
as ``${NAME}`` is taken from the environment variable ``NAME`` at run time.
"""

from __future__ import annotations

import os
import re
from typing import Any

OBJECT_STORE_TYPES = ("s3", "s3_compatible")
DATABASE_TYPES = ("postgresql",)
SPEC_TYPES = OBJECT_STORE_TYPES + DATABASE_TYPES
DIRECT_TYPES = ("parquet", "jdbc")
ALL_TYPES = SPEC_TYPES + DIRECT_TYPES

REQUIRED_FIELDS = {
    "s3": ("bucket", "path"),
    "s3_compatible": ("bucket", "path", "endpoint_url"),
    "postgresql": ("host", "database", "table"),
    "parquet": ("path",),
    "jdbc": ("url", "table"),
}

DEFAULT_POSTGRES_PORT = 5432

# A credential reference: ${NAME} with NAME of letters, digits and underscores.
SECRET_REFERENCE = re.compile(r"^\$\{[A-Za-z0-9_]+\}$")


class EndpointError(ValueError):
    """An endpoint that cannot be read or written."""


def endpoint_type(endpoint: Any, where: str = "endpoint") -> str:
    if not isinstance(endpoint, dict):
        raise EndpointError(f"{where}: must be an object")
    kind = endpoint.get("type")
    if not isinstance(kind, str) or not kind:
        raise EndpointError(f"{where}: missing field 'type'")
    if kind not in ALL_TYPES:
        raise EndpointError(f"{where}: unknown type {kind!r}")
    return kind


def check_endpoint(endpoint: Any, where: str = "endpoint") -> dict:
    """Raise ``EndpointError`` naming the first missing field."""
    kind = endpoint_type(endpoint, where)
    for field in REQUIRED_FIELDS[kind]:
        value = endpoint.get(field)
        if value is None or (isinstance(value, str) and not value.strip()):
            raise EndpointError(f"{where}: missing field '{field}'")
    options = endpoint.get("options", {})
    if not isinstance(options, dict):
        raise EndpointError(f"{where}: 'options' must be an object")
    return endpoint


def resolve_secret(value: Any, field: str) -> str | None:
    """The credential's value, with ``${NAME}`` read from the environment."""
    if value is None or value == "":
        return None
    text = str(value)
    if SECRET_REFERENCE.match(text):
        name = text[2:-1]
        if name not in os.environ:
            raise EndpointError(f"credential '{field}' refers to unset variable {name}")
        return os.environ[name]
    return text


def object_uri(endpoint: dict) -> str:
    """``s3a://bucket/path``: bucket and path joined with one '/'."""
    return f"s3a://{endpoint['bucket']}/{endpoint['path']}"


def jdbc_url(endpoint: dict) -> str:
    if endpoint["type"] == "jdbc":
        return endpoint["url"]
    port = endpoint.get("port") or DEFAULT_POSTGRES_PORT
    return f"jdbc:postgresql://{endpoint['host']}:{port}/{endpoint['database']}"


def location(endpoint: dict) -> str:
    """Where the data lives: a file URI or ``jdbc-url#table``."""
    kind = endpoint["type"]
    if kind in OBJECT_STORE_TYPES:
        return object_uri(endpoint)
    if kind == "parquet":
        return str(endpoint["path"])
    return f"{jdbc_url(endpoint)}#{endpoint['table']}"


def file_options(endpoint: dict) -> dict[str, str]:
    """Per-read/per-write options for object storage.

    The Hadoop file-system cache is disabled for the bucket so that options
    of one endpoint are never served to another endpoint of the same bucket.
    """
    kind = endpoint["type"]
    opts: dict[str, str] = {}
    if kind in OBJECT_STORE_TYPES:
        opts["fs.s3a.impl.disable.cache"] = "true"
        access = resolve_secret(endpoint.get("access_key"), "access_key")
        secret = resolve_secret(endpoint.get("secret_key"), "secret_key")
        if access and secret:
            opts["fs.s3a.access.key"] = access
            opts["fs.s3a.secret.key"] = secret
            opts["fs.s3a.aws.credentials.provider"] = (
                "org.apache.hadoop.fs.s3a.SimpleAWSCredentialsProvider")
        if kind == "s3_compatible":
            opts["fs.s3a.endpoint"] = str(endpoint["endpoint_url"])
            opts["fs.s3a.path.style.access"] = "true"
    opts.update({k: str(v) for k, v in endpoint.get("options", {}).items()})
    return opts


def jdbc_options(endpoint: dict) -> dict[str, str]:
    kind = endpoint["type"]
    # PostgreSQL's driver would otherwise hold a whole result in memory.
    opts = {"url": jdbc_url(endpoint), "dbtable": str(endpoint["table"]), "fetchsize": "10000"}
    if kind == "postgresql":
        opts["driver"] = "org.postgresql.Driver"
    elif endpoint.get("driver"):
        opts["driver"] = str(endpoint["driver"])
    user = resolve_secret(endpoint.get("user"), "user")
    password = resolve_secret(endpoint.get("password"), "password")
    if user:
        opts["user"] = user
    if password:
        opts["password"] = password
    opts.update({k: str(v) for k, v in endpoint.get("options", {}).items()})
    return opts


def dataset_key(endpoint: dict) -> tuple:
    """Identity of the dataset an endpoint names, for overlap checks.

    Object stores: (type, bucket, path parts); databases: (type, host, port,
    database, table).  Credentials and endpoint URLs do not take part.
    """
    kind = endpoint["type"]
    if kind in OBJECT_STORE_TYPES:
        parts = tuple(p for p in str(endpoint["path"]).split("/") if p)
        return (kind, str(endpoint["bucket"]), parts)
    if kind == "parquet":
        path = str(endpoint["path"])
        scheme, _, rest = path.rpartition("://") if "://" in path else ("file", "", path)
        if scheme == "file" and rest.startswith("file:"):
            rest = rest[5:]
        return ("parquet", scheme, tuple(p for p in rest.split("/") if p))
    if kind == "postgresql":
        port = str(endpoint.get("port") or DEFAULT_POSTGRES_PORT).strip()
        return (kind, str(endpoint["host"]), port, str(endpoint["database"]),
                str(endpoint["table"]))
    return (kind, str(endpoint["url"]), str(endpoint["table"]))


def overlaps(a: dict, b: dict) -> bool:
    """True when writing one endpoint would destroy data read from the other.

    Folders overlap when one path is a prefix of the other at a '/' boundary.
    """
    ka, kb = dataset_key(a), dataset_key(b)
    if ka[0] != kb[0]:
        return False
    if ka[0] in OBJECT_STORE_TYPES or ka[0] == "parquet":
        if ka[1] != kb[1]:
            return False
        pa, pb = ka[2], kb[2]
        n = min(len(pa), len(pb))
        return pa[:n] == pb[:n]
    return ka == kb


def redact(endpoint: dict) -> dict:
    """A copy safe to log: credential values replaced."""
    hidden = {}
    for key, value in endpoint.items():
        if key in ("access_key", "secret_key", "password") and value:
            hidden[key] = "***"
        elif key == "options" and isinstance(value, dict):
            hidden[key] = {k: ("***" if "secret" in k or "password" in k or "key" in k
                               else v) for k, v in value.items()}
        else:
            hidden[key] = value
    return hidden
