"""Input table schemas. All columns are nullable and rows may be duplicated.

Three keys are assumed to be unique: ``party.skpartyidentifier``, ``mapping_details.detail_seq`` and
``object_history.history_seq``. Log lines with the same file and byte offset are duplicates.
"""

SCHEMAS = {
    "person": """
        per_id string, per_or_bus_flg string, deleteflag boolean,
        modifiedon timestamp_ntz, loadedon timestamp_ntz""",
    "party": "skpartyidentifier bigint, partyidentifier string, sourcesystemidentifier int",
    "person_child": """
        per_id string, kind string, type_cd string, per_id_nbr string, entity_name string,
        case_id bigint, deleteflag boolean""",
    "person_attr": """
        per_id string, char_type_cd string, effdt date, adhoc_char_val string, char_val string,
        char_val_fk1 string, deleteflag boolean, modifiedon timestamp_ntz,
        loadedon timestamp_ntz""",
    "case_attr": """
        case_id bigint, char_type_cd string, seq_num int, adhoc_char_val string,
        deleteflag boolean""",
    "ref_data": """
        field_code string, description string, deleteflag boolean,
        modifiedon timestamp_ntz, loadedon timestamp_ntz""",
    "organisation": """
        fkpartyidentifier bigint, sourcesystemidentifier int, businessregistrationnumber string,
        organisationname string, tradingname string, liquidationdate timestamp_ntz,
        selfserviceindicator string, companyvatregistrationnumber string, numberofemployees int,
        organisationtypecode string, foundeddate timestamp_ntz, legalentitycode string,
        legalorganisationcode string, billformattypecode string,
        partyannualconsumptionvalue decimal(18,2), modifiedby string, modifiedon timestamp_ntz,
        createdby string, createdon timestamp_ntz""",
    "code_lists": """
        list_name string, sourcecode string, domainname string, sourcesystemname string,
        domainreferencecode string, wfn_id bigint, node_id bigint, wf_id bigint, wfs_id bigint,
        object_type_id bigint, object_type string, historytypeid bigint, historytypename string""",
    "mapping_details": """
        detail_seq bigint, map_id bigint, map_name string, user_defined1 string,
        user_defined2 string, user_defined3 string, user_defined4 string, user_defined5 string""",
    "workflow_status": "object_id bigint, object_type_id bigint, wfn_id bigint",
    "object_history": """
        history_seq bigint, objectid bigint, objecttypeid bigint, historytypeid bigint,
        historydesc string, createdon timestamp_ntz""",
    "server_log": "log_file string, byte_pos bigint, line string",
}
