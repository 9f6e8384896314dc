"""JDBC sinks: appends, and keyed merges applied in one database transaction.

Rows are written by the executors into a staging table with Spark's JDBC
writer; the merge itself then runs inside the database as a few set-based
statements in one transaction.  With a batch log table the transaction also
records the batch id, so a batch delivered twice is applied once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                column_types: str | None = None) -> None:
    """Insert every row; duplicates are kept."""
    writer = df.write
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, table, mode="append", properties=properties or {})


def _connection(spark: SparkSession, url: str, properties: dict[str, str] | None):
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in (properties or {}).items():
        props.setProperty(key, value)
    return jvm.java.sql.DriverManager.getConnection(url, props)


def execute(spark: SparkSession, url: str, statements: list[str], properties: dict[str, str] | None = None,
            batch_log: str | None = None, query: str | None = None, batch_id: int | None = None) -> bool:
    """Run ``statements`` in one transaction on the driver's connection.

    With ``batch_log`` the transaction first checks and then records
    ``(query, batch_id)``; a batch already logged is skipped (returns False).
    Any error rolls everything back and is raised.
    """
    conn = _connection(spark, url, properties)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        if batch_log is not None:
            done = stmt.executeQuery(
                f"SELECT COUNT(*) FROM {batch_log} WHERE query_name = '{query}' AND batch_id = {int(batch_id)}"
            )
            done.next()
            if done.getLong(1) > 0:
                conn.rollback()
                return False
        for sql in statements:
            stmt.executeUpdate(sql)
        if batch_log is not None:
            stmt.executeUpdate(f"INSERT INTO {batch_log} VALUES ('{query}', {int(batch_id)})")
        conn.commit()
        return True
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def ensure_batch_log(spark: SparkSession, url: str, batch_log: str,
                     properties: dict[str, str] | None = None) -> None:
    """Create the batch log table when it does not exist yet."""
    try:
        execute(spark, url, [f"CREATE TABLE {batch_log} (query_name VARCHAR(200), batch_id BIGINT)"], properties)
    except Exception as err:
        if "already exists" not in str(err).lower():
            raise


def is_logged(spark: SparkSession, url: str, batch_log: str, query: str, batch_id: int,
              properties: dict[str, str] | None = None) -> bool:
    """Whether ``(query, batch_id)`` is in the batch log already."""
    conn = _connection(spark, url, properties)
    try:
        rs = conn.createStatement().executeQuery(
            f"SELECT COUNT(*) FROM {batch_log} WHERE query_name = '{query}' AND batch_id = {int(batch_id)}"
        )
        rs.next()
        return rs.getLong(1) > 0
    finally:
        conn.close()


def stage(df: DataFrame, url: str, staging: str, properties: dict[str, str] | None = None,
          column_types: str | None = None) -> None:
    """Write ``df`` from the executors into a fresh staging table."""
    _stage(df, url, staging, properties, column_types)


def _stage(df: DataFrame, url: str, staging: str, properties, column_types) -> None:
    writer = df.write
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.jdbc(url, staging, mode="overwrite", properties=properties or {})


def merge_statements(table: str, staging: str, cols: list[str], keys: list[str], mode: str,
                     value: str | None = None, text_keys: list[str] | tuple = (),
                     dialect: str = "standard") -> list[str]:
    """SQL that merges ``staging`` into ``table``, in the ``standard`` dialect or that of ``mysql``.

    ``upsert`` overwrites matched rows, ``accumulate`` adds ``value`` to
    matched rows, ``replace_groups`` deletes every group (``keys``) present in
    the staging table and inserts the staged rows, ``insert`` appends the
    staged rows, and ``replace`` leaves nothing but them.  Column names are
    quoted because Spark's JDBC writer creates them quoted, keeping their case.
    Keys in ``text_keys`` are compared exactly: by their bytes in MySQL, which
    may ignore case, and otherwise with a sentinel appended, because databases
    may ignore trailing spaces.
    """
    mysql = dialect == "mysql"

    def q(c: str) -> str:
        return f"`{c}`" if mysql else f'"{c}"'

    def same(a: str, b: str, k: str) -> str:
        if k in text_keys and mysql:
            return f"CAST({a}.{q(k)} AS BINARY) = CAST({b}.{q(k)} AS BINARY)"
        if k in text_keys:
            return f"({a}.{q(k)} || '|') = ({b}.{q(k)} || '|')"
        return f"{a}.{q(k)} = {b}.{q(k)}"

    insert_cols = ", ".join(q(c) for c in cols)
    insert_vals = ", ".join(f"s.{q(c)}" for c in cols)
    insert = f"INSERT INTO {table} ({insert_cols}) SELECT {insert_cols} FROM {staging}"
    if mode == "insert":
        return [insert]
    if mode == "replace":
        return [f"DELETE FROM {table}", insert]
    if mode == "replace_groups":
        match = " AND ".join(same("s", table, k) for k in keys)
        return [f"DELETE FROM {table} WHERE EXISTS (SELECT 1 FROM {staging} s WHERE {match})", insert]
    others = [c for c in cols if c not in keys]
    if mode == "upsert":
        sets = {c: f"s.{q(c)}" for c in others}
    elif mode == "accumulate":
        sets = {value: f"t.{q(value)} + s.{q(value)}"}
    else:
        raise ValueError(f"unknown merge mode {mode!r}")
    on = " AND ".join(same("t", "s", k) for k in keys)
    if mysql:  # which has no MERGE
        new = ", ".join(f"t.{q(c)} = {v}" for c, v in sets.items())
        return [
            f"UPDATE {table} t JOIN {staging} s ON {on} SET {new}",
            f"INSERT INTO {table} ({insert_cols}) SELECT {insert_vals} FROM {staging} s "
            f"WHERE NOT EXISTS (SELECT 1 FROM {table} t WHERE {on})",
        ]
    new = ", ".join(f"{q(c)} = {v}" for c, v in sets.items())
    return [
        f"MERGE INTO {table} t USING {staging} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {new} "
        f"WHEN NOT MATCHED THEN INSERT ({insert_cols}) VALUES ({insert_vals})"
    ]


def jdbc_merge(df: DataFrame, url: str, table: str, keys: list[str], mode: str, value: str | None = None,
               properties: dict[str, str] | None = None, column_types: str | None = None,
               batch_log: str | None = None, query: str | None = None, batch_id: int | None = None) -> bool:
    """Stage ``df`` and merge it into ``table`` in one transaction."""
    staging = f"{table}_STAGE"
    _stage(df, url, staging, properties, column_types)
    statements = merge_statements(table, staging, df.columns, keys, mode, value, text_columns(df), dialect_of(url))
    return execute(df.sparkSession, url, statements, properties, batch_log, query, batch_id)


def dialect_of(url: str) -> str:
    """The SQL dialect of the database behind a JDBC address."""
    return "mysql" if url.startswith(("jdbc:mysql:", "jdbc:mariadb:")) else "standard"


def text_columns(df: DataFrame) -> list[str]:
    """Names of the string columns of ``df``."""
    return [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]


def jdbc_upsert(df: DataFrame, url: str, table: str, keys: list[str], **kw) -> bool:
    """Insert new keys and overwrite existing ones."""
    return jdbc_merge(df, url, table, keys, "upsert", **kw)


def jdbc_accumulate(df: DataFrame, url: str, table: str, keys: list[str], value: str, **kw) -> bool:
    """Insert new keys and add ``value`` to existing ones."""
    return jdbc_merge(df, url, table, keys, "accumulate", value=value, **kw)


def jdbc_replace_groups(df: DataFrame, url: str, table: str, group_keys: list[str], **kw) -> bool:
    """Replace every group present in ``df``; other groups stay."""
    return jdbc_merge(df, url, table, group_keys, "replace_groups", **kw)
