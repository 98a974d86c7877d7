SELECT * EXCLUDE outcome FROM ${bureau_delivery_upsert}
