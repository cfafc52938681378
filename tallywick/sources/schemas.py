"""Declared schemas of the raw tables that are audited or read as streams."""

ACTIVITY_LOG = """
    event_id BIGINT, account_id BIGINT, member_id BIGINT, event_time TIMESTAMP_NTZ,
    received_at TIMESTAMP_NTZ, event_type STRING, product_id BIGINT, amount DECIMAL(12,2),
    duration_ms INT, url STRING, props STRING
"""

ACCOUNTS = """
    account_id BIGINT, account_name STRING, parent_id BIGINT, country STRING, segment STRING,
    plan_code STRING, seats INT, balance DECIMAL(12,2), created_at TIMESTAMP_NTZ,
    signup_form STRUCT<staff: STRING, budget: STRING, founded_on: STRING, consent: STRING>
"""

INVOICES = """
    invoice_id BIGINT, account_id BIGINT, issued_on DATE, due_on DATE, status STRING,
    currency STRING, total DECIMAL(14,2), memo STRING
"""

INVOICE_LINES = """
    invoice_id BIGINT, line_no INT, product_id BIGINT, quantity INT, unit_price DECIMAL(10,2),
    discount DECIMAL(3,2), tax_rate DECIMAL(3,2)
"""
