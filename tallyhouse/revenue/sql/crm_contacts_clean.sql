-- uses: crm_objects_by_state
SELECT object_id AS contact_id, texts['email'] AS email, texts['firstname'] AS first_name,
       texts['lastname'] AS last_name,
       texts['company'] AS company_name, texts['jobtitle'] AS job_title, texts['lifecyclestage'] AS lifecycle_stage,
       texts['owner_id'] AS owner_id, updated_at
FROM crm_objects_by_state
WHERE mirror_state = 'stored' AND object_type = 'contacts'
