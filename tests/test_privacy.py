"""No raw personal value reaches the stored order-line rows."""

import os

from pyspark.sql import functions as F

from orderflow.jobs import orders as jobs
from orderflow.sources.lookups import parse_body
from orderflow.sources.tables import Tables


def test_no_raw_contact_value_in_export(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    t = Tables(spark, base)
    user = parse_body(F.col("body"), "user")
    users = t.link_responses.where((F.col("property") == "user") & (F.col("status") == 200))
    raw = set()
    for column in ("email", "phone"):
        raw |= {r[0] for r in t.order_headers.select(column).where(F.col(column).isNotNull()).distinct().collect()}
    for field in ("VACPF", "VAMobile"):
        raw |= {r[0] for r in users.select(user[field]).where(user[field].isNotNull()).distinct().collect()}
    raw = {v for v in raw if len(v) >= 6}
    assert raw
    exported = jobs.stringify_export(spark, base)
    values = set()
    for column in ("cpf", "celular", "email_ordem", "id_sistema", "uuid", "login", "asb_id"):
        values |= {r[0] for r in exported.select(column).distinct().collect()}
    assert not (raw & values)
    digests = exported.select("cpf", "celular", "email_ordem").collect()
    for row in digests:
        for v in row:
            assert v in ("na", "None") or (len(v) == 64 and all(c in "0123456789abcdef" for c in v))
