"""cartlens: household revenue analytics as Spark DataFrame jobs.

Layers:
  * sources    - read and guard raw purchase lines, survey answers, category maps
  * functions  - column expressions (strict dates, exact money sums, safe ratios, hash draws)
  * operators  - per-household value, deciles, concentration, features, model, risk, categories
  * plans      - multi-step entry points that write layer tables and dashboard extracts
  * streaming  - incremental ingest and per-household upsert with Structured Streaming
  * jobs       - one function per named query, taking (spark, tables_dir)
"""

__version__ = "0.1.0"
