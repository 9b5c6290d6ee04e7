"""Writers: typed log tables, text folders, JDBC tables, catalog tables and
wide-column cells."""
