"""Readers: text folders, login logs, delimited and GBK lines, message
topics, wide-column cells, JDBC and catalog tables."""
