"""etlforge: declarative batch ETL jobs run as Spark DataFrame plans, with the
reports, checks, audits and streaming loads built on them."""
