"""Volume, service, client and staffing reports built from the fact table or interval data."""
