-- The 25 keys of an interval row, as a list of names.
row_date, lob, vq_name, ent_client, ent_clienttype, ent_tfntype, ent_toaddress, cagtfn_ent_client,
ent_consortium, ent_contactconstituenttype, ent_function, ent_language, ent_programcd,
ent_subfunction, orx_cagaccount, orx_cagcarrier, orx_caggroup, ent_sector, cagtfn_ent_marketsegment,
interaction_type_code, interaction_type_sk, ent_offshorerestrictflag, media_name,
group_combination_key, interaction_subtype_code
