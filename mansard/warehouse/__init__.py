"""Database exports: a star schema for relational databases and nested documents for document stores."""
