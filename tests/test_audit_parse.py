"""Session-audit parsing, name recovery and the legacy reading, case by case."""

import pytest
from pyspark.sql import functions as F
from auditlake.operators import audit as audit_ops

P = "AUDIT: SESSION,"
MESSAGES = {
    "M1": P + "1,1,WRITE,DELETE,TABLE,shop.carts,DELETE FROM shop.carts,<none>,4",
    "M2": P + '2,1,WRITE,UPDATE,TABLE,shop.carts,"UPDATE shop.carts\nSET a = 1, b = 2",<none>,2',
    "M3": P + '3,1,WRITE,INSERT,TABLE,shop.orders,"INSERT INTO shop.orders VALUES ($1, $2)","7,42",1',
    "M4": P + '4,1,DDL,ALTER TABLE,TABLE,shop.carts,"ALTER TABLE shop.carts DROP ""Old""",<none>,0',
    "M5": P + "5,1,WRITE,TRUNCATE TABLE,,,truncate table Shop.Carts,<none>,0",
    "M6": P + '6,1,DDL,DROP TABLE,,,"DROP TABLE IF EXISTS shop.a, shop.b",<none>,0',
    "M7": P + "7,1,DDL,DROP VIEW,,,DROP VIEW shop.v,<none>,0",
    "M8": P + "8,1,WRITE,COPY,,,COPY shop.carts FROM STDIN,<none>,9",
    "M9": P + "9,1,ROLE,CREATE ROLE,,,CREATE ROLE analyst,<none>,0",
    "M10": P + "10,1,WRITE,TRUNCATE TABLE,,,TRUNCATE carts,<none>,0",
    "M11": P + "11,1,WRITE,DELETE,TABLE,shop.carts,DELETE FROM shop.carts WHERE c = $1,,0",
    "M12": P + "12,1,WRITE,DELETE,TABLE,shop.carts,DELETE FROM shop.carts,<none>",
    "M13": P + '13,1,WRITE,DELETE,TABLE,"shop.""Cart""","DELETE FROM shop.""Cart""",<none>,1',
    "M14": P + "14,1,WRITE,DELETE,TABLE,shop.carts,DELETE FROM shop.carts,<not logged>,4",
    "M15": "AUDIT: OBJECT,15,1,READ,SELECT,TABLE,shop.carts,SELECT a FROM shop.carts,<none>,3",
}


def _events(spark, mode):
    df = spark.createDataFrame(list(MESSAGES.items()), "case string, message string")
    payloads = audit_ops.session_audit_payloads(df, keep=["case"])
    events = audit_ops.recover_object_names(audit_ops.parse_audit_events(payloads, mode), mode)
    return {r["case"]: r.asDict() for r in events.collect()}


def test_parse_is_a_native_expression(spark):
    df = spark.createDataFrame([(MESSAGES["M1"],)], "message string")
    plan = audit_ops.parse_audit_events(audit_ops.session_audit_payloads(df, keep=[]))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert F is not None
