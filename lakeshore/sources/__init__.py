"""Readers and writers: raw tables with declared schemas (raw), CSV and JSON files
and dated exports (files), JDBC extracts (jdbc), object-storage relations
(external), clustered lookup layouts (layout) and the layered warehouse folder
(warehouse)."""
