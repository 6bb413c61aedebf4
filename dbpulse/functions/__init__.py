"""Column expressions shared by the transforms and the views."""
