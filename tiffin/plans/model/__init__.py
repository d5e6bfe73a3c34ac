"""The model layer: a snowflake schema of six dimensions and two facts."""
