"""Generic DataFrame operators, independent of specific tables and clinical concepts."""
