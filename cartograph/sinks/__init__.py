"""Writers: report folders, stored tables, JDBC targets and pre-export checks."""
