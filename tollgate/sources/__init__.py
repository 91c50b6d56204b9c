"""Sources: landed REST calls and a REST data source that fetches on executors."""
