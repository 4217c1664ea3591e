"""Explicit schemas for the extracts, so jobs need not read file footers to infer them."""

SCHEMAS = {
    "account_map": "old_index bigint, old_account string, new_account string, new_index bigint",
    "ledger_headers": """
        doc_id bigint, debit_index bigint, credit_index bigint, overhead_index bigint,
        posted_at timestamp_ntz""",
    "ledger_lines": """
        line_id bigint, doc_id bigint, account_index bigint, amount decimal(19,5), memo string,
        posted_at timestamp_ntz, loaded_at timestamp_ntz""",
    "asset_lines": "asset_id bigint, doc_id bigint, account_index bigint, amount decimal(19,5)",
    "journal_map": "old_index bigint, new_index bigint",
    "journal_lines": """
        line_id bigint, doc_id bigint, account_index bigint, amount decimal(19,5), memo string,
        posted_at timestamp_ntz""",
    "roads": "row_id bigint, road_name string",
    "gis_addresses": "object_id bigint, road string, address string, road_row_id bigint",
    "civic_addresses": """
        address_id bigint, part1 string, part2 string, part3 string, gis_object_id bigint,
        verified_object_id bigint""",
    "directory_entries": """
        dn string, cn string, object_class array<string>, object_category string, account string,
        given_name string, surname string, display_name string, title string, department string,
        mail string, telephone string, principal_name string, employee_id string,
        create_timestamp timestamp_ntz, when_created timestamp_ntz, when_changed timestamp_ntz,
        office string, last_logon string, home_drive string, home_directory string,
        script_path string, manager string, account_control int, members array<string>""",
    "positions": """
        login_name string, emp_no string, position_code string, position_desc string,
        job_code string, locn string, locn_desc string, reports_to_position string,
        reports_to_position_desc string, effective_at timestamp_ntz""",
    "servers": """
        server_name string, version_banner string, captured_at timestamp_ntz,
        db_names array<string>, target_server string""",
    "login_catalog": """
        server_name string, catalog_view string, login_name string, sid binary, login_type string,
        is_disabled int, default_database string, has_access int, deny_login int,
        password_hash binary, is_policy_checked int, is_expiration_checked int, xstatus int,
        remote_server_id bigint""",
    "db_users": "server_name string, db_name string, user_name string, sid binary",
}
