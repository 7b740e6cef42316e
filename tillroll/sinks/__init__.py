"""Where results go: catalog tables and views, SQL over them, and JDBC databases."""
