"""Queries and jobs: one function per question, over a folder of tables or catalog tables."""
