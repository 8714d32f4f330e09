"""Store configuration for keyed tables, including connector options and credentials."""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

from feedworks import storage
from feedworks.redaction import contains_secret
from feedworks.tables.base import KeyedTable
from feedworks.tables.external import JdbcTable, PhoenixTable
from feedworks.tables.folder import FolderTable


@dataclass(frozen=True)
class Store:
    """A store at an ``address``: ``jdbc:<url>``, ``phoenix:<ZooKeeper URL>``, or a folder with a subfolder per table.

    ``connector`` is the Phoenix data source format name, and ``driver`` is the JDBC driver class. Credentials and extra
    ``options`` are passed unchanged to every read and write. See :class:`JdbcTable` for ``doubles_as_text``.
    """

    address: str
    connector: str = "phoenix"
    driver: str | None = None
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    doubles_as_text: bool = False

    def __post_init__(self) -> None:
        if self.address.startswith(("jdbc:", "phoenix:")) and contains_secret(
            self.address
        ):
            raise ValueError(
                "an address shows in logs and errors, so give the password in a store profile instead"
            )

    @classmethod
    def parse(cls, spec: str) -> "Store":
        """Parse an address, or load the fields from a ``store:<path>`` JSON profile to keep secrets out of logs."""
        if spec.startswith("store:"):
            return cls(
                **json.loads(
                    Path(spec.removeprefix("store:")).read_text(encoding="utf-8")
                )
            )
        return cls(spec)

    def connector_options(self) -> dict[str, str]:
        overrides = {
            "driver": self.driver,
            "user": self.user,
            "password": self.password,
        }
        return {
            **self.options,
            **{name: value for name, value in overrides.items() if value is not None},
        }

    def table(
        self,
        spark: SparkSession,
        name: str,
        keys: Sequence[str],
        sequence_by: Sequence[str] = (),
    ) -> KeyedTable:
        options = self.connector_options()
        if self.address.startswith("jdbc:"):
            as_text = self.doubles_as_text
            return JdbcTable(
                spark,
                self.address,
                name,
                keys,
                sequence_by,
                options,
                doubles_as_text=as_text,
            )
        if self.address.startswith("phoenix:"):
            zookeeper_url = self.address.removeprefix("phoenix:")
            return PhoenixTable(
                spark, zookeeper_url, name, keys, sequence_by, options, self.connector
            )
        return FolderTable(
            spark, storage.join(self.address, name), keys, sequence_by, options=options
        )
