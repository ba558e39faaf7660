"""The silver layer: validation rules, deduplication, upserts, schema conformance and data quality audits."""
