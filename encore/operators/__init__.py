"""Composable DataFrame operators: star-schema builders and the reports built on them."""
