"""Sources and sinks: message topics, JDBC tables and file tables.

Topic and database access only builds reader and writer options; the
transformations never depend on where rows come from, so the same code runs
on a Kafka topic, a JDBC table or files holding the same columns.
"""
