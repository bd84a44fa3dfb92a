"""Readers and writers: log lines, text files, ZIP archives, the staged
table, the JSON report and JDBC tables."""
