"""Data quality audits for records that the report omits, miscounts or accepts without checking."""
