"""Reading raw JSON text and files under declared schemas, and writing results."""
