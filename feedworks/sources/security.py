"""Authentication settings for Kafka brokers that require TLS."""

import json
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import SparkSession

from feedworks import storage

_CONNECTIONS = "connections"
_PLAIN_LOGIN_MODULE = "org.apache.kafka.common.security.plain.PlainLoginModule"
_KERBEROS_LOGIN_MODULE = "com.sun.security.auth.module.Krb5LoginModule"


@dataclass(frozen=True)
class SecurityProfile:
    """Settings for SASL authentication over TLS. Readers and writers share a profile to prevent configuration drift.

    ``login`` is ``"kerberos"`` or ``"password"``. Without ``principal`` and ``keytab``, or ``username`` and
    ``password``, credentials come from the JVM's JAAS configuration. ``truststore`` also defaults to the JVM's.
    """

    login: str
    service_name: str = "kafka"
    truststore: str | None = None
    truststore_password: str | None = field(default=None, repr=False)
    principal: str | None = None
    keytab: str | None = None
    username: str | None = None
    password: str | None = field(default=None, repr=False)

    def __post_init__(self) -> None:
        credential_fields = {
            "kerberos": ("principal", "keytab"),
            "password": ("username", "password"),
        }
        if self.login not in credential_fields:
            raise ValueError(
                f"login must be 'kerberos' or 'password', not {self.login!r}"
            )
        for login, field_names in credential_fields.items():
            is_set = [getattr(self, name) is not None for name in field_names]
            if any(is_set) and not (all(is_set) and login == self.login):
                raise ValueError(
                    f"{' and '.join(field_names)} go together, and only with a {login} login"
                )

    @classmethod
    def from_file(cls, path: str) -> "SecurityProfile":
        """Read a profile from a JSON file with the same field names, which keeps secrets off the command line."""
        return cls(**json.loads(Path(path).read_text(encoding="utf-8")))

    def kafka_options(self) -> dict[str, str]:
        """Return the security options for a Kafka source or sink."""
        is_kerberos = self.login == "kerberos"
        options = {
            "kafka.security.protocol": "SASL_SSL",
            "kafka.sasl.mechanism": "GSSAPI" if is_kerberos else "PLAIN",
            "kafka.sasl.kerberos.service.name": (
                self.service_name if is_kerberos else None
            ),
            "kafka.sasl.jaas.config": self._login_entry(),
            "kafka.ssl.truststore.location": self.truststore,
            "kafka.ssl.truststore.password": self.truststore_password,
        }
        return {name: value for name, value in options.items() if value is not None}

    def _login_entry(self) -> str | None:
        if self.username is not None:
            return f"{_PLAIN_LOGIN_MODULE} required username={_quoted(self.username)} password={_quoted(self.password)};"
        if self.principal is not None:
            credentials = (
                f"keyTab={_quoted(self.keytab)} principal={_quoted(self.principal)}"
            )
            return f"{_KERBEROS_LOGIN_MODULE} required useKeyTab=true storeKey=true {credentials};"
        return None


def record_connection(
    spark: SparkSession, checkpoint: str, connection_options: dict[str, str]
) -> None:
    """Append this run's connection options to the history stored in the stream's checkpoint."""
    folder = storage.join(checkpoint, _CONNECTIONS)
    storage.get_or_create_metadata(
        spark,
        storage.join(
            folder, f"start-{len(storage.list_child_names(spark, folder)):06d}"
        ),
        lambda: connection_options,
    )


def read_last_connection(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    """Return the ``source_options`` and ``target_options`` of a secured relay's latest run, with secrets redacted."""
    folder = storage.join(checkpoint, _CONNECTIONS)
    return storage.read_metadata(
        spark, storage.join(folder, storage.list_child_names(spark, folder)[-1])
    )


def _quoted(value: str) -> str:
    return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'
